"""Transform raw borrower records into the cleaned layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.borrowers import is_missing, is_usable_age
from riskloom.functions.numeric import finite_or_null, is_binary
from riskloom.operators.quantiles import exact_medians
from riskloom.operators.splitting import SEED, split_each_stratum, with_stratum_rank
from riskloom.schemas.credit import (
    CLEANED_LAYER_SCHEMA,
    DEPENDENTS,
    FEATURE_TYPES,
    INCOME,
    LABEL,
    MISSING_FLAGS,
    LINEAGE_COLUMNS,
)

_ID_LIMIT = 2**63
_ID_RANGE_BITS = 52


def filter_usable_ages(records: DataFrame) -> DataFrame:
    """Drop records whose age is missing or out of range."""
    return records.filter(is_usable_age(F.col("age")))


def filter_labelled(records: DataFrame) -> DataFrame:
    """Drop records whose outcome is neither 0 nor 1."""
    return records.filter(is_binary(F.col(LABEL)))


def filter_trainable(records: DataFrame) -> DataFrame:
    """Keep records with the valid age and binary label required for training."""
    return filter_labelled(filter_usable_ages(records))


def null_non_finite(records: DataFrame) -> DataFrame:
    """Replace NaN and infinite feature values with null."""
    return records.withColumns(
        {
            name: finite_or_null(F.col(name))
            for name, dtype in FEATURE_TYPES.items()
            if dtype == "double"
        }
    )


def flag_missing(records: DataFrame) -> DataFrame:
    """Add 0/1 indicators for missing income and dependents, so models can still use missingness after imputation."""
    return records.withColumns(
        {
            flag: is_missing(F.col(name)).cast("int")
            for name, flag in MISSING_FLAGS.items()
        }
    )


def fit_fill_medians(raw: DataFrame) -> dict[str, float | None]:
    """Compute the medians of income and dependents over all raw rows, including those that cleaning drops."""
    return exact_medians(raw, list(MISSING_FLAGS))


def fill_missing(records: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinite values with each column's fill value."""
    return records.withColumns(
        {
            name: F.coalesce(finite_or_null(F.col(name)), F.lit(value))
            for name, value in fills.items()
        }
    )


def backfill_ids(records: DataFrame, first_id: int) -> DataFrame:
    """Assign sequential ids starting at ``first_id`` to records with a null id. Only those records are shuffled."""
    null_id_records = with_stratum_rank(
        records.filter(F.col("id").isNull()), [], LINEAGE_COLUMNS
    )
    backfilled = null_id_records.withColumn("id", F.col("rn") - 1 + first_id).select(
        *records.columns
    )
    return records.filter(F.col("id").isNotNull()).unionByName(backfilled)


def first_free_id(raw: DataFrame) -> int:
    """Return the start of an unused id range large enough for all raw rows with a null id.

    The range starts after the maximum id. If that would overflow 64 bits, use the highest sufficient gap
    between the 4,096 buckets into which ids are aggregated.
    """
    bucket_stats = (
        raw.groupBy(F.shiftright("id", _ID_RANGE_BITS))
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .collect()
    )
    n_null_ids = sum(count for _, min_id, _, count in bucket_stats if min_id is None)
    used_ranges = sorted(
        (
            (min_id, max_id)
            for _, min_id, max_id, _ in bucket_stats
            if min_id is not None
        ),
        reverse=True,
    )
    if not used_ranges:
        return 1
    upper_bound = _ID_LIMIT
    for min_id, max_id in [*used_ranges, (None, -_ID_LIMIT - 1)]:
        if upper_bound - max_id > max(n_null_ids, 1):
            return max_id + 1
        upper_bound = min_id
    raise ValueError(f"The raw table leaves no run of {n_null_ids} unused ids")


def assign_split(records: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the warehouse's random 70/15/15 ``split``, stratified by label."""
    return split_each_stratum(records, LABEL, LINEAGE_COLUMNS, seed)


def clean(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """Build the cleaned layer from raw records with lineage columns: filter, split, flag, impute and backfill ids."""
    trainable_records, medians, first_id = run_concurrently(
        raw.sparkSession,
        lambda: assign_split(filter_trainable(raw), seed),
        lambda: fit_fill_medians(raw),
        lambda: first_free_id(raw),
    )
    return (
        trainable_records.transform(null_non_finite)
        .transform(flag_missing)
        .transform(fill_missing, medians)
        .transform(backfill_ids, first_id)
        .select(*CLEANED_LAYER_SCHEMA)
    )


def audit_cleaning(raw: DataFrame) -> DataFrame:
    """Count raw rows, null ids and missing values, grouped by the first cleaning rule failed (or ``kept``)."""
    age, label = F.col("age"), F.col(LABEL)
    outcome = (
        F.when(age.isNull(), "age_missing")
        .when(~is_usable_age(age), "age_out_of_range")
        .when(label.isNull(), "label_missing")
        .when(~is_binary(label), "label_not_binary")
        .otherwise("kept")
    )
    return raw.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("id").isNull()).alias("n_null_id"),
        F.count_if(is_missing(F.col(INCOME))).alias("n_missing_income"),
        F.count_if(is_missing(F.col(DEPENDENTS))).alias("n_missing_dependents"),
    )
