"""Tables stored as plain Parquet folders that any engine can read."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from secrets import randbelow
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import Schema, to_ddl
from riskloom.sources import files


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet folder with a declared schema. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()

    def create(self) -> Self:
        """Create an empty table if it does not exist."""
        files.make_folder(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        """Read the full table. Filters on partition columns benefit from partition pruning."""
        return self._read(self.path)

    def present(self, values: Iterable) -> set:
        """Return the given values of the first partition column for which a partition folder exists."""
        child_names = files.list_child_names(self.spark, self.path)
        return {
            value
            for value in values
            if f"{self.partition_by[0]}={value}" in child_names
        }

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read rows with the given values in the first partition column, without listing other partitions' files."""
        if not (existing_values := self.present(values)):
            return self._no_rows()
        return self._read(
            *(
                f"{self.path}/{self.partition_by[0]}={value}"
                for value in sorted(existing_values)
            )
        )

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(self._no_rows())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        # With a shared attempt id, this commit would also publish task output left by a killed append.
        attempt_options = {"mapreduce.job.application.attempt.id": 1 + randbelow(2**30)}
        self._writer(df).mode("append").options(**attempt_options).parquet(self.path)

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select(
            [
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in self.schema.items()
            ]
        )

    def _read(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema).write.partitionBy(*self.partition_by)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = ParquetTable(df.sparkSession, path, dict(df.dtypes), partition_by)
    table.replace(df)
    return table.read()
