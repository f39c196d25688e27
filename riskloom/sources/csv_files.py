"""Convert delivered CSV files to and from a table of numbered lines.

Every job that processes deliveries takes lines (``schemas.credit.LINES_SCHEMA``), so it behaves the same on a folder
of files and on an archive table of their lines. Large files are split across multiple tasks.
"""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import join_lookup
from riskloom.operators.layout import pin_partitions
from riskloom.schemas.credit import HEADER_LINE, LINES_SCHEMA, RECORD_SCHEMA
from riskloom.sources import files
from riskloom.sources.inputs import build_file_stream_reader
from riskloom.sources.scratch import make_scratch_folder

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Lines never contain a line feed, so using it for every special character makes the CSV writer output them verbatim.
_VERBATIM_CSV_OPTIONS = {
    **dict.fromkeys(["sep", "quote", "comment", "lineSep"], "\n"),
    **dict.fromkeys(["ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"], "false"),
    "emptyValue": "",
}

# The block lookup table has about one row per 128 MB. Broadcasting it avoids shuffling all the text.
_BLOCK_ALLOWANCE = 8

# Spark names an unnamed column "_c" followed by its position.
_INDEX_COLUMN_PATTERN = re.compile(r"unnamed|_c\d+$", re.IGNORECASE)


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under the folder as numbered lines, without copying or modifying them.

    ``file_name`` is the path relative to the folder and ``delivered_at`` is the file's modification time.
    A single file path is also accepted. An initial pass counts the lines in each block, so the files
    must not change while the result is in use.
    """
    text_df = _with_file_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(folder), folder
    )
    return _with_line_numbers(_with_read_order(pin_partitions(text_df)))


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed CSV file using its header and an inferred schema, and drop its index columns."""
    df = spark.read.csv(path, header=True, inferSchema=True, nullValue="NA")
    return df.drop(*(name for name in df.columns if _INDEX_COLUMN_PATTERN.match(name)))


def watch_csv_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the text of files as they arrive. Use ``get_micro_batch_lines`` to number each micro-batch's lines."""
    return _with_file_metadata(
        build_file_stream_reader(spark, files_per_batch)
        .options(**_TEXT_OPTIONS)
        .text(folder),
        folder,
    )


def get_micro_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Return the numbered lines of a ``watch_csv_folder`` micro-batch, whose partitioning is already fixed."""
    return _with_line_numbers(_with_read_order(batch_df))


def _with_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    root = files.get_absolute_path(text_df.sparkSession, folder).rstrip("/")
    return text_df.select(
        F.col("_metadata.file_path").alias("url"),
        F.lit(len(root)).alias("root_length"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("line_text"),
    )


def _with_read_order(text_df: DataFrame) -> DataFrame:
    """Add ``read_order``. Tasks read each file block sequentially, so values are consecutive within a block."""
    return text_df.withColumn("read_order", F.monotonically_increasing_id())


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Convert read order to line numbers by counting the lines in the preceding blocks of each file."""
    lines_before = F.sum("lines").over(
        Window.partitionBy("url").orderBy("block")
    ) - F.col("lines")
    path = F.url_decode(
        F.replace(F.parse_url("url", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.substr(path, F.col("root_length") + 2)
    block_offsets = (
        text_df.groupBy("url", "root_length", "block")
        .agg(F.count("*").alias("lines"), F.min("read_order").alias("first"))
        .select(
            "url",
            "block",
            F.when(relative_path != "", relative_path)
            .otherwise(F.substring_index(path, "/", -1))
            .alias("file_name"),
            (lines_before + 1 - F.col("first")).alias("shift"),
        )
    )
    joined_df = join_lookup(text_df, block_offsets, ["url", "block"], _BLOCK_ALLOWANCE)
    return joined_df.withColumn("line_no", F.col("read_order") + F.col("shift")).select(
        *LINES_SCHEMA
    )


def restore_csv_files(lines: DataFrame, max_lines_per_part: int = 10_000_000) -> str:
    """Write archived lines to a scratch folder as CSV files with headers, and return the folder.

    There is no shuffle: each task writes its portion of a delivery as part files, each with its own header.
    Records are preserved, but line endings, empty lines and line numbers are not. File names may not be path-safe,
    so the output is partitioned by a hash of the name; see ``with_original_file_names``.
    """
    folder = f"{make_scratch_folder(lines.sparkSession)}/deliveries"
    records = lines.filter(F.col("line_no") != HEADER_LINE)
    line_text = F.regexp_replace("line_text", r"\r\z", "")
    output_df = records.select(
        F.sha1("file_name").alias("delivery"), line_text.alias(",".join(RECORD_SCHEMA))
    )
    writer = output_df.write.partitionBy("delivery").options(
        **_VERBATIM_CSV_OPTIONS, maxRecordsPerFile=max_lines_per_part
    )
    writer.csv(folder, header=True)
    return folder


def with_original_file_names(
    restored_df: DataFrame, archive_df: DataFrame
) -> DataFrame:
    """Replace ``file_name`` in rows read from restored files with the original name from the archive."""
    name_lookup = (
        archive_df.select("file_name")
        .distinct()
        .withColumn("digest", F.sha1("file_name"))
    )
    digest = F.regexp_extract("file_name", "^delivery=([0-9a-f]+)/", 1)
    keyed_df = restored_df.withColumn("digest", digest).drop("file_name")
    return join_lookup(keyed_df, name_lookup, ["digest"]).select(restored_df.columns)
