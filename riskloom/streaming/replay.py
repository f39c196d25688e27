"""Replay stored logs through the streaming jobs for dry runs and backtesting."""

import math

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.logistic import fit_logistic
from riskloom.models.store import save_model
from riskloom.plans.datasets import (
    load_delivered_lines,
    load_serving_model,
    load_training_rows,
)
from riskloom.schemas.credit import RECORD_SCHEMA
from riskloom.sources.csv_files import (
    restore_csv_files,
    watch_csv_folder,
    with_original_file_names,
)
from riskloom.sources.inputs import (
    INPUT_SCHEMAS,
    get_input_path,
    read_input,
    watch_parquet_folder,
)
from riskloom.sources.scratch import make_scratch_folder
from riskloom.streaming.credit import ApplicationScoringJob, RawIngestJob, GroupRatesJob
from riskloom.streaming.service import (
    BatchResponseJob,
    HourlySummaryJob,
    LatestPredictionJob,
    RequestScoringJob,
)

DEFAULT_NUM_CHUNKS = 3


def replay_as_stream(
    spark: SparkSession, data_dir: str, name: str, pieces: int = DEFAULT_NUM_CHUNKS
) -> DataFrame:
    """Read an input table as a stream split into several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first split into smaller files in scratch space.
    """
    input_df = read_input(spark, data_dir, name)
    folder = get_input_path(data_dir, name)
    if len(input_df.inputFiles()) < max(pieces, 2):
        folder = f"{make_scratch_folder(spark)}/{name}"
        rows_per_file = math.ceil(
            input_df.count() / (pieces * spark.sparkContext.defaultParallelism)
        )
        input_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        input_df = spark.read.schema(input_df.schema).parquet(folder)
    return watch_parquet_folder(
        spark,
        folder,
        INPUT_SCHEMAS[name],
        math.ceil(len(input_df.inputFiles()) / pieces),
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score single requests as they arrive, and return the predictions table."""
    job = RequestScoringJob(
        spark, make_scratch_folder(spark), load_serving_model(spark, data_dir)
    )
    return job.catch_up(replay_as_stream(spark, data_dir, "predict_requests"))


def stream_batch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score batch requests as they arrive, and return one nested response for each accepted batch."""
    job = BatchResponseJob(
        spark, make_scratch_folder(spark), load_serving_model(spark, data_dir)
    )
    return job.catch_up(replay_as_stream(spark, data_dir, "batch_requests"))


def stream_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the request stream, and return each customer's latest prediction."""
    job = LatestPredictionJob(
        spark, make_scratch_folder(spark), load_serving_model(spark, data_dir)
    )
    return job.catch_up(replay_as_stream(spark, data_dir, "predict_requests"))


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the request stream, and return hourly request counts, predicted churn rate and mean probability."""
    job = HourlySummaryJob(
        spark, make_scratch_folder(spark), load_serving_model(spark, data_dir)
    )
    return job.catch_up(replay_as_stream(spark, data_dir, "predict_requests"))


def stream_application_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic credit default model, score applications as they arrive, and return the scores."""
    folder = make_scratch_folder(spark)
    save_model(
        spark, fit_logistic(load_training_rows(spark, data_dir)), f"{folder}/model"
    )
    return ApplicationScoringJob(spark, folder, f"{folder}/model").catch_up(
        replay_as_stream(spark, data_dir, "credit_applications")
    )


def stream_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream labelled scores from external models, and return each model's rates by age group."""
    return GroupRatesJob(spark, make_scratch_folder(spark)).catch_up(
        replay_as_stream(spark, data_dir, "bureau_scores")
    )


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore CSV files from the archive, ingest them in micro-batches, and return the raw table."""
    archive_df = load_delivered_lines(spark, data_dir)
    landing_folder = restore_csv_files(archive_df)
    files_per_batch = (
        len(spark.read.text(landing_folder, recursiveFileLookup=True).inputFiles())
        // DEFAULT_NUM_CHUNKS
        + 1
    )
    records_df = RawIngestJob(spark, make_scratch_folder(spark)).catch_up(
        watch_csv_folder(spark, landing_folder, files_per_batch)
    )
    return with_original_file_names(
        records_df.select("file_name", *RECORD_SCHEMA), archive_df
    )
