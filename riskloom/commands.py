"""CLI commands. Each public function defines a subcommand, and its parameters become the options."""

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.churn import ChurnModel, load_churn_model
from riskloom.models.store import load_model
from riskloom.operators.cleaning import flag_missing, filter_trainable
from riskloom.operators.deliveries import infer_columns
from riskloom.operators.quality import count_by_split
from riskloom.operators.splitting import SEED
from riskloom.operators.thresholds import TARGET_RECALL
from riskloom.plans import ingest, preparation, serving, studies, tuning, warehouse
from riskloom.schemas import credit, service
from riskloom.schemas.service import DEFAULT_THRESHOLD, SERVING_MODEL_VERSION
from riskloom.sources import files
from riskloom.sources.csv_files import (
    read_csv_with_header,
    read_csv_folder,
    watch_csv_folder,
)
from riskloom.sources.database import EMBEDDED_URL, Database
from riskloom.sources.inputs import read_parquet, watch_parquet_folder
from riskloom.sources.table import overwrite_table
from riskloom.streaming.credit import ApplicationScoringJob, RawIngestJob, GroupRatesJob
from riskloom.streaming.job import StreamJob
from riskloom.streaming.service import (
    ResponseLogJob,
    BatchResponseJob,
    HourlySummaryJob,
    LatestPredictionJob,
    RequestScoringJob,
    union_request_streams,
    get_latest_predictions_table,
)

FILES_PER_BATCH = 1000

_SERVICE_STREAMS = {
    "predictions": (RequestScoringJob, service.REQUESTS_SCHEMA),
    "latest": (LatestPredictionJob, service.REQUESTS_SCHEMA),
    "hourly": (HourlySummaryJob, service.REQUESTS_SCHEMA),
    "batches": (BatchResponseJob, service.BATCHES_SCHEMA),
}


def build_warehouse(
    spark: SparkSession, csv_folder: str, root: str, seed: int = SEED
) -> DataFrame:
    """Build the raw, cleaned and features layers from CSV files and show the data quality reports."""
    return warehouse.build_warehouse(spark, csv_folder, root, seed).orderBy(
        "report", "item"
    )


def merge_deliveries(spark: SparkSession, csv_folder: str, root: str) -> DataFrame:
    """Upsert CSV files into the raw table, keeping the latest record for each borrower."""
    raw_layer = ingest.MergedRawLayer(spark, root)
    raw_layer.merge(read_csv_folder(spark, csv_folder))
    return raw_layer.records.read()


def compact_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Compact the merged raw table, removing superseded records to speed up reads."""
    raw_layer = ingest.MergedRawLayer(spark, root)
    raw_layer.compact()
    return raw_layer.records.read()


def refresh_layers(
    spark: SparkSession, root: str, raw_table: str | None = None, seed: int = SEED
) -> DataFrame:
    """Rebuild the cleaned and features layers from the merged raw table under the root, or from a given raw table."""
    if raw_table:
        raw_df = read_parquet(spark, raw_table, credit.RAW_LAYER_SCHEMA)
    elif (raw_df := ingest.MergedRawLayer(spark, root).records.read()).isEmpty():
        raise ValueError(f"No deliveries were merged under {root}; name a raw table")
    return (
        warehouse.Warehouse(spark, root).refresh(raw_df, seed).orderBy("report", "item")
    )


def inspect_deliveries(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Show the header columns and inferred types of each CSV file."""
    return infer_columns(read_csv_folder(spark, csv_folder)).orderBy(
        "file_name", "position"
    )


def prepare_frame(
    spark: SparkSession, csv_folder: str, output: str, seed: int = SEED
) -> DataFrame:
    """Build and write the modelling dataset from CSV files and show row counts by split."""
    return count_by_split(
        preparation.prepare_frame(read_csv_folder(spark, csv_folder), output, seed)
    )


def export_frame(
    spark: SparkSession,
    csv_folder: str,
    url: str = EMBEDDED_URL,
    table: str = preparation.EXPORT_TABLE,
    user: str | None = None,
    password_variable: str | None = None,
) -> DataFrame:
    """Overwrite a database table with the modelling dataset. The password is read from an environment variable."""
    if password_variable and password_variable not in os.environ:
        raise ValueError(f"The environment variable {password_variable} is not set")
    database = Database(
        url, user, os.environ[password_variable] if password_variable else None
    )
    return count_by_split(
        preparation.export_frame(read_csv_folder(spark, csv_folder), database, table)
    )


def train_baseline(
    spark: SparkSession,
    csv_folder: str,
    model_folder: str,
    target_recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Train and save the baseline logistic regression model and show its metrics and threshold."""
    return studies.train_baseline(
        read_csv_folder(spark, csv_folder), model_folder, target_recall, seed
    )


def rank_models(spark: SparkSession, csv_folder: str, seed: int = SEED) -> DataFrame:
    """Train three types of credit default model and rank them by test ROC-AUC."""
    return studies.rank_models(read_csv_folder(spark, csv_folder), seed)


def assess_model(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    target_recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> studies.FinalReport:
    """Train the final model and show its test metrics, rates by age band and fairness gaps."""
    return studies.evaluate_final_model(
        read_csv_folder(spark, csv_folder), output, target_recall, seed
    )


def decide_applications(
    spark: SparkSession, source: str, model_folder: str, output: str
) -> DataFrame:
    """Flag applications by the model and threshold that assess-model saved, and show the rows per outcome."""
    decisions_df = studies.decide_applications(
        read_parquet(spark, source, credit.APPLICATIONS_SCHEMA), model_folder, output
    )
    return decisions_df.groupBy("status", "flagged").count()


def cross_validate(
    spark: SparkSession, source: str, output: str, folds: int = tuning.LOGISTIC_FOLDS
) -> DataFrame:
    """Compute out-of-fold scores for labelled applications and show the per-fold and mean ROC-AUC."""
    _, report_df = tuning.cross_validate(
        filter_trainable(read_parquet(spark, source, credit.APPLICATIONS_SCHEMA)),
        output,
        folds,
    )
    return report_df.orderBy("fold_no")


def score_applicants(
    spark: SparkSession, source: str, model_folder: str, output: str
) -> DataFrame:
    """Score a Parquet table, or a .csv file with a header row, using a saved credit default model."""
    applicants_df = (
        read_csv_with_header(spark, source)
        if source.endswith(".csv")
        else spark.read.parquet(source)
    )
    return overwrite_table(
        load_model(spark, model_folder).predict(flag_missing(applicants_df)),
        f"{output}/scores",
    )


def score_customers(
    spark: SparkSession,
    source: str,
    terms: str,
    output: str,
    model_version: str = SERVING_MODEL_VERSION,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score customer profiles for churn and show row counts by status."""
    profiles_df = read_parquet(spark, source, service.PROFILES_SCHEMA)
    model_terms_df = read_parquet(spark, terms, service.MODEL_TERMS_SCHEMA)
    scored_df = serving.score_customer_table(
        profiles_df, model_terms_df, output, model_version, threshold
    )
    return scored_df.groupBy("status").count()


def score_requests(
    spark: SparkSession,
    source: str,
    terms: str,
    output: str,
    model_version: str = SERVING_MODEL_VERSION,
) -> DataFrame:
    """Score a log of single churn requests and show request counts by status."""
    requests_df = read_parquet(spark, source, service.REQUESTS_SCHEMA)
    model = _read_churn_model(spark, terms, model_version)
    return (
        overwrite_table(
            serving.score_request_log(requests_df, model), f"{output}/answers"
        )
        .groupBy("status")
        .count()
    )


def score_batches(
    spark: SparkSession,
    source: str,
    terms: str,
    output: str,
    model_version: str = SERVING_MODEL_VERSION,
) -> DataFrame:
    """Score a log of batch churn requests and show a summary of each batch."""
    batches_df = read_parquet(spark, source, service.BATCHES_SCHEMA)
    model = _read_churn_model(spark, terms, model_version)
    return serving.score_batch_log(batches_df, model, output).drop("answers")


def stream_deliveries(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append CSV files to a raw table as they arrive."""
    if files.paths_overlap(spark, source, output):
        raise ValueError(
            f"The output {output} overlaps the watched folder, so the job would read its own tables"
        )
    return _run_streaming_job(
        RawIngestJob(spark, output),
        watch_csv_folder(spark, source, files_per_batch),
        interval,
    )


def stream_applications(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score a stream of credit applications using a saved credit default model."""
    stream_df = watch_parquet_folder(
        spark, source, credit.APPLICATIONS_SCHEMA, files_per_batch
    )
    return _run_streaming_job(
        ApplicationScoringJob(spark, output, model_folder), stream_df, interval
    )


def stream_fairness(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each external model's rates by age group from a stream of scored outcomes."""
    stream_df = watch_parquet_folder(
        spark, source, credit.BUREAU_SCORES_SCHEMA, files_per_batch
    )
    return _run_streaming_job(GroupRatesJob(spark, output), stream_df, interval)


def stream_service(
    spark: SparkSession,
    job: str,
    source: str,
    terms: str,
    output: str,
    model_version: str = SERVING_MODEL_VERSION,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score a stream of churn requests. The job is one of: predictions, latest, hourly, batches."""
    if job not in _SERVICE_STREAMS:
        raise ValueError(
            f"The job must be one of {', '.join(_SERVICE_STREAMS)}, got {job}"
        )
    job_class, schema = _SERVICE_STREAMS[job]
    stream_df = watch_parquet_folder(spark, source, schema, files_per_batch)
    return _run_streaming_job(
        job_class(spark, output, _read_churn_model(spark, terms, model_version)),
        stream_df,
        interval,
    )


def stream_answers(
    spark: SparkSession,
    requests: str,
    batches: str,
    terms: str,
    output: str,
    model_version: str = SERVING_MODEL_VERSION,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Log responses to single and batch requests as they arrive. Restart with a new version to switch models."""
    requests_df = watch_parquet_folder(
        spark, requests, service.REQUESTS_SCHEMA, files_per_batch
    )
    stream_df = union_request_streams(
        requests_df,
        watch_parquet_folder(spark, batches, service.BATCHES_SCHEMA, files_per_batch),
    )
    return _run_streaming_job(
        ResponseLogJob(spark, output, _read_churn_model(spark, terms, model_version)),
        stream_df,
        interval,
    )


def compact_latest(spark: SparkSession, output: str) -> DataFrame:
    """Drop replaced predictions from the table of a stopped stream-service job of the kind latest."""
    table = get_latest_predictions_table(spark, output)
    table.compact()
    return table.read()


def _read_churn_model(spark: SparkSession, terms: str, version: str) -> ChurnModel:
    return load_churn_model(
        read_parquet(spark, terms, service.MODEL_TERMS_SCHEMA), version
    )


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, interval: str | None
) -> DataFrame:
    job.start(stream_df, interval).awaitTermination()
    return job.result()


COMMANDS = (
    build_warehouse,
    merge_deliveries,
    compact_deliveries,
    refresh_layers,
    inspect_deliveries,
    prepare_frame,
    export_frame,
    train_baseline,
    rank_models,
    assess_model,
    decide_applications,
    cross_validate,
    score_applicants,
    score_customers,
    score_requests,
    score_batches,
    stream_deliveries,
    stream_applications,
    stream_fairness,
    stream_service,
    stream_answers,
    compact_latest,
)
