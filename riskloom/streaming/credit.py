"""Credit-risk streaming jobs: CSV ingestion, application scoring and fairness monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.borrowers import is_usable_age
from riskloom.models.store import load_model
from riskloom.operators.cleaning import flag_missing, filter_usable_ages
from riskloom.operators.deliveries import (
    select_valid_records,
    parse_lines,
    select_rejected_lines,
)
from riskloom.operators.fairness import (
    GROUP_RATE_TYPES,
    count_decisions,
    with_group_rates,
)
from riskloom.operators.features import with_age_group
from riskloom.operators.ranking import filter_valid_scores
from riskloom.schemas.credit import (
    APPLICATIONS_SCHEMA,
    RAW_LAYER_SCHEMA,
    REJECTED_LINES_SCHEMA,
)
from riskloom.session import session_settings
from riskloom.sources.csv_files import get_micro_batch_lines
from riskloom.sources.scratch import cached
from riskloom.sources.table import ParquetTable
from riskloom.streaming.job import StreamJob

APPLICATION_SCORES_SCHEMA = {
    "application_id": "bigint",
    "submitted_at": "timestamp",
    "age_group": "string",
    "probability": "double",
}
GROUP_RATES_SCHEMA = {"model_name": "string", "age_group": "string", **GROUP_RATE_TYPES}


def _overwrite_batch_partition(
    table: ParquetTable, df: DataFrame, batch_no: int
) -> None:
    """Overwrite the micro-batch's own partition, so that retries are idempotent."""
    table.replace_partitions(df.withColumn("batch_no", F.lit(batch_no)))


class RawIngestJob(StreamJob):
    """Ingest files from ``watch_csv_folder``, appending valid records to ``credit`` and invalid lines to ``rejects``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.records = self._table("credit", RAW_LAYER_SCHEMA, batch_no="bigint")
        self.rejects = self._table("rejects", REJECTED_LINES_SCHEMA, batch_no="bigint")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(parse_lines(get_micro_batch_lines(batch_df))) as parsed_df:
            _overwrite_batch_partition(
                self.records, select_valid_records(parsed_df), batch_no
            )
            _overwrite_batch_partition(
                self.rejects, select_rejected_lines(parsed_df), batch_no
            )

    def result(self) -> DataFrame:
        return self.records.read().select(*RAW_LAYER_SCHEMA)


class ApplicationScoringJob(StreamJob):
    """Score applications with a saved credit default model, and quarantine those with an unusable age."""

    def __init__(self, spark: SparkSession, folder: str, model_folder: str) -> None:
        super().__init__(spark, folder)
        self.model = load_model(spark, model_folder)
        self.scores = self._table(
            "scores", APPLICATION_SCORES_SCHEMA, batch_no="bigint"
        )
        self.quarantine = self._table(
            "quarantine", APPLICATIONS_SCHEMA, batch_no="bigint"
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df) as applications_df:
            features_df = flag_missing(
                with_age_group(filter_usable_ages(applications_df))
            )
            _overwrite_batch_partition(
                self.scores, self.model.predict(features_df), batch_no
            )
            _overwrite_batch_partition(
                self.quarantine,
                applications_df.filter(~is_usable_age(F.col("age"))),
                batch_no,
            )

    def result(self) -> DataFrame:
        return self.scores.read().select(*APPLICATION_SCORES_SCHEMA)


class GroupRatesJob(StreamJob):
    """Maintain running rates per model and age group. The streaming state holds four counts per group."""

    output_mode = "complete"
    state_partitions = 4

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.rates = self._table("rates", GROUP_RATES_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_group_rates(
            count_decisions(
                filter_valid_scores(stream_df, label="defaulted"),
                ["model_name", "age_group"],
            )
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # Limit shuffle partitions: each one checkpoints its own state store, and there are only a few groups.
        with session_settings(
            stream_df.sparkSession,
            {"spark.sql.shuffle.partitions": str(self.state_partitions)},
        ):
            return super().start(stream_df, interval)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.rates.replace(batch_df)

    def result(self) -> DataFrame:
        return self.rates.read()
