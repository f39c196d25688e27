"""Streaming jobs for the churn service.

Duplicate requests can arrive arbitrarily late and must still count once, which rules out watermark-based deduplication.
Duplicates share the same ``sent_at``, so the tables are partitioned by send date. Each micro-batch checks
for duplicates only in the partitions it touches, and skips ids that are already known to be new.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import ratio_or_zero
from riskloom.functions.times import utc_date, utc_hour
from riskloom.models.churn import ChurnModel
from riskloom.operators import batches
from riskloom.operators.predictions import filter_failed, filter_successful
from riskloom.operators.requests import once_per_request, score_requests
from riskloom.schemas.service import OK
from riskloom.sources.merge import (
    MergeOnReadTable,
    DeduplicatedTable,
    compute_spans_by_condition,
)
from riskloom.sources.scratch import cached
from riskloom.streaming.job import StreamJob

_REQUEST_FIELDS = {"request_id": "bigint", "customer_id": "bigint"}
_PREDICTION_FIELDS = {"churn_probability": "double", "prediction": "boolean"}
_RESPONSE_FIELDS = {**_PREDICTION_FIELDS, "threshold": "double"}
_SCORING_METADATA_FIELDS = {"model_version": "string", "scored_at": "timestamp"}
_BATCH_ITEM_RESPONSE_FIELDS = {
    "request_id": "bigint",
    "position": "int",
    "customer_id": "bigint",
    **_RESPONSE_FIELDS,
    **_SCORING_METADATA_FIELDS,
}
_HOURLY_SUM_FIELDS = {
    "n_requests": "bigint",
    "n_scored": "bigint",
    "n_flagged": "bigint",
    "probability_sum": "double",
}

PREDICTIONS_SCHEMA = {**_REQUEST_FIELDS, **_RESPONSE_FIELDS, **_SCORING_METADATA_FIELDS}
RESPONSE_LOG_SCHEMA = {"source": "string", **_BATCH_ITEM_RESPONSE_FIELDS}
QUARANTINE_SCHEMA = {**_REQUEST_FIELDS, "caller_name": "string", "status": "string"}
LATEST_PREDICTIONS_SCHEMA = {
    "customer_id": "bigint",
    "request_id": "bigint",
    "sent_at": "timestamp",
    **_RESPONSE_FIELDS,
}
COUNTED_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "hour_start": "timestamp",
    **_PREDICTION_FIELDS,
    "batch_no": "bigint",
}
HOURLY_SUMMARY_SCHEMA = {
    "hour_start": "timestamp",
    "n_requests": "bigint",
    "n_scored": "bigint",
    "churn_rate": "double",
    "avg_probability": "double",
}


def _with_sent_date(df: DataFrame) -> DataFrame:
    return df.withColumn("sent_on", utc_date("sent_at"))


class RequestScoringJob(StreamJob):
    """Append each single request exactly once: to ``predictions`` on success, or to ``quarantine`` with its status."""

    def __init__(self, spark: SparkSession, folder: str, model: ChurnModel) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.predictions = self._daily_table(
            "predictions", PREDICTIONS_SCHEMA, ["request_id"]
        )
        self.quarantine = self._daily_table(
            "quarantine", QUARANTINE_SCHEMA, ["request_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _with_sent_date(score_requests(stream_df, self.model)).select(
            *QUARANTINE_SCHEMA, *_RESPONSE_FIELDS, "sent_on"
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        is_ok = F.col("status") == OK
        with cached(once_per_request(batch_df)) as scored_df:
            ok_spans, failed_spans = compute_spans_by_condition(
                scored_df, "sent_on", "request_id", is_ok, ~is_ok
            )
            run_concurrently(
                self.spark,
                lambda: self.predictions.insert_new(
                    self.model.stamp(filter_successful(scored_df)), ok_spans
                ),
                lambda: self.quarantine.insert_new(
                    filter_failed(scored_df), failed_spans
                ),
            )

    def result(self) -> DataFrame:
        return self.predictions.read().select(*PREDICTIONS_SCHEMA)


class BatchResponseJob(StreamJob):
    """Append one response per accepted batch, with scoring metadata. Quarantine rejected batches and failed items."""

    def __init__(self, spark: SparkSession, folder: str, model: ChurnModel) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.responses = self._daily_table(
            "responses",
            batches.RESPONSE_SCHEMA | _SCORING_METADATA_FIELDS,
            ["batch_id"],
        )
        self.rejected_batches = self._daily_table(
            "rejected_batches", batches.VERDICT_SCHEMA, ["batch_id"]
        )
        self.failed_members = self._daily_table(
            "failed_members", batches.FAILED_MEMBER_SCHEMA, ["batch_id", "position"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return batches.zip_members_with_ids(stream_df)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        is_ok = F.col("verdict") == OK
        has_failures = F.array_size("failures") > 0
        with cached(
            _with_sent_date(batches.predict_batches(batch_df, self.model))
        ) as scored_df:
            ok_spans, rejected_spans, failed_spans = compute_spans_by_condition(
                scored_df, "sent_on", "batch_id", is_ok, ~is_ok, is_ok & has_failures
            )
            run_concurrently(
                self.spark,
                lambda: self.responses.insert_new(
                    self.model.stamp(batches.responses(scored_df)), ok_spans
                ),
                lambda: self.rejected_batches.insert_new(
                    batches.rejected_batches(scored_df), rejected_spans
                ),
                lambda: self.failed_members.insert_new(
                    batches.failed_members(scored_df), failed_spans
                ),
            )

    def result(self) -> DataFrame:
        return self.responses.read().select(*batches.RESPONSE_SCHEMA)


def get_latest_predictions_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table of predictions and scoring metadata that ``LatestPredictionJob`` maintains in ``folder``."""
    schema = LATEST_PREDICTIONS_SCHEMA | _SCORING_METADATA_FIELDS
    return MergeOnReadTable(
        spark,
        f"{folder}/latest",
        schema,
        key=["customer_id"],
        version=["sent_at", "request_id"],
    )


class LatestPredictionJob(StreamJob):
    """Upsert each customer's latest prediction by ``sent_at``. A late-arriving older request never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str, model: ChurnModel) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.latest = get_latest_predictions_table(spark, folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scored_df = filter_successful(
            score_requests(
                stream_df.filter(F.col("customer_id").isNotNull()), self.model
            )
        )
        return scored_df.select(*LATEST_PREDICTIONS_SCHEMA)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.latest.upsert(self.model.stamp(batch_df))

    def result(self) -> DataFrame:
        return self.latest.read().select(*LATEST_PREDICTIONS_SCHEMA)


class HourlySummaryJob(StreamJob):
    """Maintain request counts, predicted churn rate and mean probability per UTC hour, including late-arriving requests.

    Each micro-batch writes partial sums for previously unseen requests, which are then rolled up into the summary.
    """

    def __init__(self, spark: SparkSession, folder: str, model: ChurnModel) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.counted = self._daily_table(
            "counted_requests", COUNTED_REQUESTS_SCHEMA, ["request_id"]
        )
        self.sums = self._table(
            "sums",
            {"hour_start": "timestamp", **_HOURLY_SUM_FIELDS},
            sent_on="date",
            batch_no="bigint",
        )
        self.summary = self._table("summary", HOURLY_SUMMARY_SCHEMA, sent_on="date")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scored_df = _with_sent_date(score_requests(stream_df, self.model)).withColumn(
            "hour_start", utc_hour("sent_at")
        )
        return scored_df.select(
            "request_id", "hour_start", *_PREDICTION_FIELDS, "sent_on"
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(once_per_request(batch_df)) as requests_df:
            affected_dates = self.counted.insert_new(
                requests_df.withColumn("batch_no", F.lit(batch_no).cast("long"))
            )
        # Read the rows back because an earlier attempt may have written some. The filter prunes other batches' files.
        new_requests_df = self.counted.read_partitions(affected_dates).filter(
            F.col("batch_no") == batch_no
        )
        partial_sums_df = new_requests_df.groupBy(
            "sent_on", "batch_no", "hour_start"
        ).agg(
            F.count("*").alias("n_requests"),
            F.count("churn_probability").alias("n_scored"),
            F.count_if("prediction").alias("n_flagged"),
            F.sum("churn_probability").alias("probability_sum"),
        )
        self.sums.replace_partitions(partial_sums_df)
        summary_df = (
            self.sums.read_partitions(affected_dates)
            .groupBy("sent_on", "hour_start")
            .agg(
                F.sum("n_requests").alias("n_requests"),
                F.sum("n_scored").alias("n_scored"),
                ratio_or_zero(F.sum("n_flagged"), F.sum("n_scored")).alias(
                    "churn_rate"
                ),
                ratio_or_zero(F.sum("probability_sum"), F.sum("n_scored")).alias(
                    "avg_probability"
                ),
            )
        )
        self.summary.replace_partitions(summary_df)

    def result(self) -> DataFrame:
        return self.summary.read().select(*HOURLY_SUMMARY_SCHEMA)


def union_request_streams(
    single_requests_df: DataFrame, batch_requests_df: DataFrame
) -> DataFrame:
    """Union the single and batch request streams into the input stream for ``ResponseLogJob``."""
    zipped_df = batches.zip_members_with_ids(batch_requests_df).withColumn(
        "source", F.lit("batch")
    )
    return single_requests_df.withColumn("source", F.lit("single")).unionByName(
        zipped_df, allowMissingColumns=True
    )


class ResponseLogJob(StreamJob):
    """Log responses to single requests and batch items in one table, with model version and scoring time.

    The job can be restarted with a different model. Stored responses are never overwritten, even if a request is redelivered.
    """

    def __init__(self, spark: SparkSession, folder: str, model: ChurnModel) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.answers = self._table(
            "answers", _BATCH_ITEM_RESPONSE_FIELDS, source="string", sent_on="date"
        )
        self._singles = self._daily_table(
            "answers/source=single", _BATCH_ITEM_RESPONSE_FIELDS, ["request_id"]
        )
        self._members = self._daily_table(
            "answers/source=batch",
            _BATCH_ITEM_RESPONSE_FIELDS,
            ["request_id", "position"],
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        is_single = F.col("source") == "single"
        scored_df = _with_sent_date(
            filter_successful(score_requests(batch_df.filter(is_single), self.model))
        )
        singles_df = once_per_request(
            scored_df.select(*_REQUEST_FIELDS, *_RESPONSE_FIELDS, "sent_on")
        ).withColumn("position", F.lit(0))
        accepted_df = _with_sent_date(
            batches.filter_accepted_batches(
                batches.predict_batches(batch_df.filter(~is_single), self.model)
            )
        )
        batch_items_df = accepted_df.select(
            F.col("batch_id").alias("request_id"),
            F.inline("answers"),
            "threshold",
            "sent_on",
        )
        run_concurrently(
            self.spark,
            lambda: self._log(self._singles, singles_df),
            lambda: self._log(self._members, batch_items_df),
        )

    def result(self) -> DataFrame:
        return self.answers.read().select(*RESPONSE_LOG_SCHEMA)

    def _log(self, table: DeduplicatedTable, responses_df: DataFrame) -> None:
        with cached(responses_df) as cached_df:
            table.insert_new(self.model.stamp(cached_df))
