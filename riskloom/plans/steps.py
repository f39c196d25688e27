"""Individual pipeline steps, run in isolation to inspect their effect on the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cleaning
from riskloom.operators.features import with_age_group
from riskloom.plans.datasets import (
    load_keyed_raw_records,
    load_raw_records,
    load_training_rows,
)
from riskloom.schemas.credit import FEATURES, LABEL, MISSING_FLAGS, RECORD_SCHEMA


def filter_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of borrowers aged 18 to 120."""
    return cleaning.null_non_finite(
        cleaning.filter_usable_ages(load_raw_records(spark, data_dir))
    )


def filter_binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records whose label is 0 or 1."""
    return cleaning.null_non_finite(
        cleaning.filter_labelled(load_raw_records(spark, data_dir))
    )


def filter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records in the warehouse's ``train`` split, before imputation."""
    split_df = cleaning.assign_split(
        cleaning.filter_trainable(load_keyed_raw_records(spark, data_dir))
    )
    return cleaning.null_non_finite(split_df.filter(F.col("split") == "train")).select(
        *RECORD_SCHEMA
    )


def select_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label and the ten features from the training set, excluding borrower identifiers."""
    return cleaning.null_non_finite(load_training_rows(spark, data_dir)).select(
        LABEL, *FEATURES
    )


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's missing-value flags for income and number of dependents."""
    return cleaning.flag_missing(load_raw_records(spark, data_dir)).select(
        "id", *MISSING_FLAGS.values()
    )


def impute_median_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing income and dependents in the raw records with the global medians."""
    raw_df = load_raw_records(spark, data_dir)
    return cleaning.fill_missing(raw_df, cleaning.fit_fill_medians(raw_df)).select(
        "id", *MISSING_FLAGS
    )


def backfill_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with missing IDs backfilled with new, unique values."""
    records = cleaning.null_non_finite(load_keyed_raw_records(spark, data_dir))
    return cleaning.backfill_ids(records, cleaning.first_free_id(records)).select(
        *RECORD_SCHEMA
    )


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's age group, or null if the age matches no group."""
    return with_age_group(load_raw_records(spark, data_dir)).select(
        "id", "age", "age_group"
    )
