"""Ingest delivered CSV files into the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.deliveries import (
    select_valid_records,
    infer_columns,
    parse_lines,
    select_rejected_lines,
)
from riskloom.plans.datasets import load_delivered_lines
from riskloom.schemas.credit import (
    LINEAGE_COLUMNS,
    RAW_LAYER_SCHEMA,
    RECORD_SCHEMA,
    REJECTED_LINES_SCHEMA,
)
from riskloom.sources.csv_files import read_csv_folder, restore_csv_files
from riskloom.sources.merge import MergeOnReadTable
from riskloom.sources.scratch import cached, make_scratch_folder
from riskloom.sources.table import ParquetTable


class RawLayer:
    """Full-load raw table that stores valid records and rejected lines in separate partitions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.lines = ParquetTable(
            spark,
            f"{root}/raw/credit",
            RAW_LAYER_SCHEMA | REJECTED_LINES_SCHEMA | {"outcome": "string"},
            ["outcome"],
        )
        self.records = ParquetTable(
            spark, f"{self.lines.path}/outcome=good", RAW_LAYER_SCHEMA
        )
        self.rejects = ParquetTable(
            spark, f"{self.lines.path}/outcome=rejected", REJECTED_LINES_SCHEMA
        )

    def load(self, lines: DataFrame) -> None:
        """Overwrite both partitions, parsing and writing each line once."""
        is_valid = F.col("reason").isNull()
        record_columns = {name: F.when(is_valid, F.col(name)) for name in RECORD_SCHEMA}
        outcome = F.when(is_valid, "good").otherwise("rejected")
        self.lines.replace(
            parse_lines(lines).withColumns({**record_columns, "outcome": outcome})
        )
        self.records.create()
        self.rejects.create()


class MergedRawLayer:
    """Incrementally loaded table of each borrower's latest record. Records with a null id are keyed by lineage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        path = f"{root}/raw/credit_merged"
        merge_key = [
            F.col("id"),
            *(F.when(F.col("id").isNull(), F.col(name)) for name in LINEAGE_COLUMNS),
        ]
        self.records = MergeOnReadTable(
            spark,
            path,
            RAW_LAYER_SCHEMA,
            merge_key,
            version=["delivered_at", *LINEAGE_COLUMNS],
        )
        self.rejects = MergeOnReadTable(
            spark,
            f"{path}_rejects",
            REJECTED_LINES_SCHEMA,
            LINEAGE_COLUMNS,
            version=["line_text"],
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert records by id, keeping the latest delivery and writing no more rows than the batch contains.

        Merges are idempotent and independent of batch order.
        """
        with cached(parse_lines(lines)) as parsed:
            self.records.upsert(select_valid_records(parsed))
            self.rejects.upsert(select_rejected_lines(parsed))

    def compact(self) -> None:
        """Remove superseded records and duplicates from storage."""
        self.records.compact()
        self.rejects.compact()


def raw_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a typed raw table, quarantine malformed lines, and return the valid records."""
    raw_layer = RawLayer(spark, make_scratch_folder(spark))
    raw_layer.load(load_delivered_lines(spark, data_dir))
    return raw_layer.records.read().select(*RECORD_SCHEMA)


def raw_layer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files into an empty table in two batches and return the final table."""
    raw_layer = MergedRawLayer(spark, make_scratch_folder(spark))
    lines = load_delivered_lines(spark, data_dir)
    in_first_batch = F.xxhash64("file_name") < 0
    raw_layer.merge(lines.filter(in_first_batch))
    raw_layer.merge(lines.filter(~in_first_batch))
    return raw_layer.records.read()


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail schema validation, with the rejection reason, for suppliers to correct."""
    return select_rejected_lines(parse_lines(load_delivered_lines(spark, data_dir)))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files to a directory and read them back as typed records."""
    lines = read_csv_folder(
        spark, restore_csv_files(load_delivered_lines(spark, data_dir))
    )
    return select_valid_records(parse_lines(lines)).select(*RECORD_SCHEMA)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema from its header and values to detect schema drift."""
    return infer_columns(load_delivered_lines(spark, data_dir))
