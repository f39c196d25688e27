"""Shared loaders for the input datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.churn import ChurnModel, load_churn_model
from riskloom.operators.batches import zip_members_with_ids
from riskloom.operators.cleaning import filter_trainable
from riskloom.operators.layout import repartition_if_small
from riskloom.operators.ranking import filter_valid_scores
from riskloom.sources.inputs import get_input_path, read_input, with_source_position


def load_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived lines of all delivered CSV files."""
    return read_input(spark, data_dir, "credit_csv_lines")


def load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed raw table."""
    return read_input(spark, data_dir, "credit_raw")


def load_keyed_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed raw table with source positions, which give even duplicate rows a unique sampling key."""
    return with_source_position(
        load_raw_records(spark, data_dir), get_input_path(data_dir, "credit_raw")
    )


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical borrower records that pass the cleaning filters, for fitting statistics and models."""
    return filter_trainable(load_raw_records(spark, data_dir))


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new credit applications that fitted statistics and models are applied to."""
    return read_input(spark, data_dir, "credit_applications")


def bureau_scores(
    spark: SparkSession, data_dir: str, holdout: str | None = None
) -> DataFrame:
    """Load valid scores from external models, optionally filtered to one holdout set."""
    scores = filter_valid_scores(
        read_input(spark, data_dir, "bureau_scores"), label="defaulted"
    )
    return scores if holdout is None else scores.filter(F.col("holdout") == holdout)


def load_serving_model(spark: SparkSession, data_dir: str) -> ChurnModel:
    """Load the churn model used for serving. Raises ``ModelNotFoundError`` if its terms are missing."""
    return load_churn_model(read_input(spark, data_dir, "model_terms"))


def load_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the single-prediction request log, including duplicates."""
    return repartition_if_small(read_input(spark, data_dir, "predict_requests"))


def load_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch request log, including duplicates, and zip each batch's members with their ids."""
    return zip_members_with_ids(read_input(spark, data_dir, "batch_requests"))
