"""The credit warehouse: raw, cleaned and features layers, and their data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import quality
from riskloom.operators.cleaning import audit_cleaning, clean, flag_missing
from riskloom.operators.features import (
    create_bounds_df,
    clip_outliers,
    fit_clip_bounds,
    with_age_group,
    with_log_features,
)
from riskloom.operators.ordering import with_row_number
from riskloom.operators.splitting import SEED, count_splits
from riskloom.plans.datasets import (
    load_delivered_lines,
    load_keyed_raw_records,
    load_raw_records,
    load_training_rows,
)
from riskloom.plans.ingest import RawLayer
from riskloom.schemas.credit import (
    CLEANED_LAYER_SCHEMA,
    CLIP_BOUNDS_SCHEMA,
    FEATURES_LAYER_SCHEMA,
    LABEL,
)
from riskloom.sources import files
from riskloom.sources.csv_files import read_csv_folder, restore_csv_files
from riskloom.sources.scratch import make_scratch_folder, scratch_scope
from riskloom.sources.table import ParquetTable


class Warehouse:
    """Warehouse layers under one root folder. Each step overwrites its tables, so it is safe to rerun.

    Split, label and age band are partition columns, so filters on them benefit from partition pruning.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.raw = RawLayer(spark, root)
        self.cleaned = ParquetTable(
            spark, f"{root}/cleaned/credit", CLEANED_LAYER_SCHEMA, ["split", LABEL]
        )
        self.clip_bounds = ParquetTable(
            spark, f"{root}/features/clip_bounds", CLIP_BOUNDS_SCHEMA
        )
        self.features = ParquetTable(
            spark,
            f"{root}/features/credit",
            FEATURES_LAYER_SCHEMA,
            ["split", LABEL, "age_group"],
        )
        self.tables = (
            self.raw.records,
            self.raw.rejects,
            self.cleaned,
            self.clip_bounds,
            self.features,
        )

    def build_cleaned(self, raw_df: DataFrame, seed: int = SEED) -> None:
        """Clean raw records that have lineage columns, and store them so all downstream readers see the same split."""
        with scratch_scope(self.spark):
            self.cleaned.replace(clean(raw_df, seed))

    def build_features(self) -> None:
        """Fit clip bounds on the stored train split, then clip all splits and add age bands and log features."""
        cleaned_df = self.cleaned.read()
        bounds = fit_clip_bounds(cleaned_df.filter(F.col("split") == "train"))
        self.clip_bounds.replace(create_bounds_df(self.spark, bounds))
        self.features.replace(
            with_log_features(clip_outliers(with_age_group(cleaned_df), bounds))
        )

    def refresh(self, raw_df: DataFrame, seed: int = SEED) -> DataFrame:
        """Build both derived layers from raw records, and return the five quality reports on the stored result."""
        self.build_cleaned(raw_df, seed)
        self.build_features()
        return quality.build_quality_reports(self.features.read())


def build_warehouse(
    spark: SparkSession, csv_folder: str, root: str, seed: int = SEED
) -> DataFrame:
    """Build every layer under ``root`` from a folder of CSV files, and return the five quality reports."""
    warehouse = Warehouse(spark, root)
    if any(
        files.paths_overlap(spark, csv_folder, table.path)
        for table in (warehouse.raw.lines, *warehouse.tables)
    ):
        raise ValueError(
            f"The CSV folder {csv_folder} overlaps a table that this job replaces"
        )
    with scratch_scope(spark):
        warehouse.raw.load(read_csv_folder(spark, csv_folder))
    return warehouse.refresh(warehouse.raw.records.read(), seed)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full warehouse job on CSV files restored from the archive, and return its quality reports."""
    return build_warehouse(
        spark,
        restore_csv_files(load_delivered_lines(spark, data_dir)),
        make_scratch_folder(spark),
    )


def cleaned_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the cleaned layer: valid rows with ids, missing-value flags, median imputation and a split."""
    return _build_cleaned_warehouse(spark, data_dir).cleaned.read()


def features_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the features layer: cleaned rows with outliers clipped, age bands and log features."""
    warehouse = _build_cleaned_warehouse(spark, data_dir)
    warehouse.build_features()
    return warehouse.features.read()


def layer_partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored features layer by split, by label and by age band, and count rows and defaults for each."""
    features_df = features_layer(spark, data_dir)
    is_default = F.col(LABEL) == 1
    partition_filters = {
        "by_split": F.col("split") == "train",
        "by_label": is_default,
        "by_age_group": F.col("age_group") == "18-24",
    }
    counts = F.count("*").alias("n"), F.count_if(is_default).alias("n_pos")
    by_split, by_label, by_age_group = (
        features_df.filter(condition).agg(F.lit(name).alias("lookup"), *counts)
        for name, condition in partition_filters.items()
    )
    return by_split.unionByName(by_label).unionByName(by_age_group)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, null ids and missing values by cleaning outcome (kept or the drop reason)."""
    return audit_cleaning(load_raw_records(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage per label in the features layer."""
    return quality.compute_label_distribution(load_training_rows(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per split in the features layer."""
    sizes = (
        count_splits(load_training_rows(spark, data_dir), LABEL)
        .groupBy("split")
        .agg(F.sum("n").alias("n"))
    )
    return with_row_number(sizes, "split")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per split and label in the features layer."""
    sizes = count_splits(load_training_rows(spark, data_dir), LABEL).select(
        "split", LABEL, "n"
    )
    return with_row_number(sizes, "split", LABEL)


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation rates for income and dependents in the features layer."""
    return quality.compute_missing_rates(
        flag_missing(load_training_rows(spark, data_dir))
    )


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per age band in the features layer, largest first."""
    return quality.count_by_age_group(
        with_age_group(load_training_rows(spark, data_dir))
    )


def _build_cleaned_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, make_scratch_folder(spark))
    warehouse.build_cleaned(load_keyed_raw_records(spark, data_dir))
    return warehouse
