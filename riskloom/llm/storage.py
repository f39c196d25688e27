"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits the rows of only one
attempt, and readers use those rows as a manifest, so failed or retried tasks cannot corrupt or duplicate data.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from riskloom.sources import files


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its qualified URI for tasks. Raise ``FileExistsError`` if it is not empty."""
    files.make_folder(spark, folder)
    if files.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.get_qualified_uri(spark, folder)


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


class NewFile:
    """An output file for the current task, written to a hidden path and renamed only if its ``with`` block succeeds."""

    def __init__(self, folder_uri: str, suffix: str) -> None:
        self.name = f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}{suffix}"
        self.size = 0
        self._file_system, self._folder = FileSystem.from_uri(folder_uri)
        self._draft = f"{self._folder}/.{self.name}.draft"

    def __enter__(self) -> "NewFile":
        self._stream = self._file_system.open_output_stream(
            self._draft, compression=None, buffer_size=2**20
        )
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._stream.close()
        if exc_type is None:
            self._file_system.move(self._draft, f"{self._folder}/{self.name}")

    def append(self, content: bytes) -> int:
        """Write bytes and return the offset at which they start."""
        self._stream.write(content)
        self.size += len(content)
        return self.size - len(content)
