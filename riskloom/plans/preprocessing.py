"""Preprocessing fitted on historical borrowers and applied to new applications, plus random application splits."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.inputs import (
    apply_inputs,
    balanced_weight,
    count_labels,
    fit_imputation,
    fit_imputation_and_scaling,
)
from riskloom.operators.cleaning import fit_fill_medians, filter_labelled
from riskloom.operators.features import Engineering, create_bounds_df
from riskloom.operators.layout import create_local_df
from riskloom.operators.quantiles import estimate_quantiles
from riskloom.operators.sampling import sample_random_batches
from riskloom.operators.splitting import hold_out, split_by_rank, with_stratum_rank
from riskloom.plans.datasets import (
    load_applications,
    load_raw_records,
    load_training_rows,
)
from riskloom.schemas.credit import (
    APPLICATION_KEY,
    CLIP_QUANTILES,
    DEPENDENTS,
    FEATURES,
    INCOME,
    LABEL,
    LOG_FEATURES,
)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians used to impute income and dependents in the cleaned layer."""
    medians = fit_fill_medians(load_raw_records(spark, data_dir))
    return create_local_df(
        spark,
        [(medians[INCOME], medians[DEPENDENTS])],
        {"med_income": "double", "med_dep": "double"},
    )


def clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 0.5% and 99.5% training quantiles of utilization, debt ratio and imputed income."""
    return create_bounds_df(
        spark, Engineering.fit(load_raw_records(spark, data_dir)).bounds
    )


def approx_cleaning_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and clip bounds for all ten features, usually in a single scan of the training set."""
    low, high = CLIP_QUANTILES
    return estimate_quantiles(
        load_training_rows(spark, data_dir), FEATURES, [low, 0.5, high]
    )


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each application's utilization, debt ratio and income to the training bounds and add log features."""
    features_df = Engineering.fit(load_raw_records(spark, data_dir)).apply(
        load_applications(spark, data_dir)
    )
    return features_df.select("application_id", *LOG_FEATURES, *LOG_FEATURES.values())


def impute_median_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the ten application features with the training medians."""
    imputation_params = fit_imputation(load_training_rows(spark, data_dir))
    return apply_inputs(load_applications(spark, data_dir), imputation_params).select(
        "application_id", *FEATURES
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the ten application features using training medians, means and standard deviations."""
    preprocessing_params = fit_imputation_and_scaling(
        load_training_rows(spark, data_dir)
    )
    return apply_inputs(
        load_applications(spark, data_dir), preprocessing_params
    ).select("application_id", *FEATURES)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training sample weights that give defaults and non-defaults equal total weight."""
    train_df = load_training_rows(spark, data_dir)
    return train_df.select(
        "id", LABEL, balanced_weight(count_labels(train_df)).alias("weight")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split labelled applications exactly 70/15/15, stratified by label."""
    return split_by_rank(
        with_stratum_rank(_load_labelled_ids(spark, data_dir), [LABEL], APPLICATION_KEY)
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of labelled applications for testing, stratified by label."""
    return hold_out(_load_labelled_ids(spark, data_dir), LABEL, APPLICATION_KEY)


def sample_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30 reproducible random batches of 1,000 applications for model benchmarks or spot checks."""
    return sample_random_batches(
        load_applications(spark, data_dir).select(*APPLICATION_KEY), APPLICATION_KEY
    )


def _load_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(load_applications(spark, data_dir)).select(
        *APPLICATION_KEY, LABEL
    )
