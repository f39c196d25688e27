"""Test each streaming job with out-of-order input, a failure injected between writes, and a restart."""

import random
from functools import partial
from itertools import groupby
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.models.churn import ChurnModel
from riskloom.operators.requests import once_per_request
from riskloom.plans import evaluation_sql, ingest_sql, serving_sql
from riskloom.plans.datasets import load_serving_model
from riskloom.session import session_settings
from riskloom.sources.csv_files import watch_csv_folder
from riskloom.sources.inputs import INPUT_SCHEMAS, get_input_path, watch_parquet_folder
from riskloom.sources.table import ParquetTable
from riskloom.streaming import replay, replay_sql
from riskloom.streaming.credit import RawIngestJob, GroupRatesJob
from riskloom.streaming.service import (
    ResponseLogJob,
    BatchResponseJob,
    HourlySummaryJob,
    LatestPredictionJob,
    RequestScoringJob,
    union_request_streams,
)
from tests import brute_force
from tests.edge_cases import CSV_LINES, TABLES
from tests.support import assert_same_rows, column, run_sql, write_inputs, write_rows


def run_with_injected_failure(make_job, read_stream, chunk_writers):
    """Write each input chunk and run the job. The first attempt at the second chunk fails right after a write."""
    for index, write_chunk in enumerate(chunk_writers):
        write_chunk()
        if index == 1:
            with pytest.MonkeyPatch.context() as patcher, pytest.raises(
                StreamingQueryException, match="Interrupted"
            ):
                for method_name in ("append", "replace", "replace_partitions"):
                    patcher.setattr(
                        ParquetTable,
                        method_name,
                        _fail_after_write(getattr(ParquetTable, method_name)),
                    )
                make_job().catch_up(read_stream())
        make_job().catch_up(read_stream())
    return make_job()


def _fail_after_write(write):
    def write_and_fail(table, df):
        write(table, df)
        raise InterruptedError

    return write_and_fail


@pytest.fixture
def run_on(spark, tmp_path):
    def run(table_name, job_class, *job_args):
        rows = random.Random(3).sample(TABLES[table_name], len(TABLES[table_name]))
        chunk_writers = [
            partial(write_rows, tmp_path / f"in/{n}.parquet", table_name, rows[n::3])
            for n in range(3)
        ]
        chunk_writers.append(
            partial(write_rows, tmp_path / "in/empty.parquet", table_name, [])
        )
        read_stream = partial(
            watch_parquet_folder,
            spark,
            str(tmp_path / "in"),
            INPUT_SCHEMAS[table_name],
            1,
        )
        with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
            return run_with_injected_failure(
                partial(job_class, spark, str(tmp_path / "out"), *job_args),
                read_stream,
                chunk_writers,
            )

    return run


@pytest.fixture(scope="module")
def model(spark, edge_dir):
    return load_serving_model(spark, edge_dir)


def count_actions_before_write(job, table_name, input_dir):
    """Count the collect() calls the job makes to write an entire input table as its first micro-batch."""
    write_rows(input_dir / "0.parquet", table_name, TABLES[table_name])
    df_class = type(job.result())
    with patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as collect_spy:
        job.catch_up(
            watch_parquet_folder(
                job.spark, str(input_dir), INPUT_SCHEMAS[table_name], 1
            )
        )
    return collect_spy.call_count


def assert_has_scoring_metadata(df):
    assert set(column(df, "model_version")) == {"1.0.0"} and all(
        column(df, "scored_at")
    )


def test_request_scoring(run_on, model, edge_dir):
    job = run_on("predict_requests", RequestScoringJob, model)
    assert_same_rows(
        job.result().drop("scored_at"), run_sql(edge_dir, replay_sql.PREDICTIONS_SQL)
    )
    quarantined_sql = f"SELECT request_id, status FROM ({serving_sql.REQUEST_RESPONSES}) WHERE status <> 'ok'"
    assert_same_rows(
        job.quarantine.read().select("request_id", "status"),
        run_sql(edge_dir, quarantined_sql),
    )


def test_request_scoring_collects_micro_batch_stats_once_for_both_tables(
    spark, model, edge_dir, tmp_path
):
    job = RequestScoringJob(spark, str(tmp_path / "out"), model)
    assert count_actions_before_write(job, "predict_requests", tmp_path / "in") == 1
    assert_same_rows(
        job.result().drop("scored_at"), run_sql(edge_dir, replay_sql.PREDICTIONS_SQL)
    )


def test_batch_responses(run_on, model, edge_dir):
    job = run_on("batch_requests", BatchResponseJob, model)
    assert_same_rows(job.result(), run_sql(edge_dir, replay_sql.BATCH_RESPONSES_SQL))
    assert_has_scoring_metadata(job.responses.read())
    assert_same_rows(
        job.failed_members.read().drop("sent_on"),
        run_sql(edge_dir, serving_sql.FAILED_MEMBERS),
    )
    rejected_sql = (
        f"SELECT * FROM ({serving_sql.BATCH_VALIDATION_RESULTS}) WHERE verdict <> 'ok'"
    )
    assert_same_rows(
        job.rejected_batches.read().drop("sent_on"), run_sql(edge_dir, rejected_sql)
    )


def test_batch_responses_collect_micro_batch_stats_once_for_all_three_tables(
    spark, model, edge_dir, tmp_path
):
    job = BatchResponseJob(spark, str(tmp_path / "out"), model)
    assert count_actions_before_write(job, "batch_requests", tmp_path / "in") == 1
    assert_same_rows(job.result(), run_sql(edge_dir, replay_sql.BATCH_RESPONSES_SQL))
    assert_same_rows(
        job.failed_members.read().drop("sent_on"),
        run_sql(edge_dir, serving_sql.FAILED_MEMBERS),
    )


def test_latest_prediction(run_on, model, edge_dir):
    job = run_on("predict_requests", LatestPredictionJob, model)
    assert_same_rows(job.result(), run_sql(edge_dir, replay_sql.LATEST_PREDICTIONS_SQL))
    assert_has_scoring_metadata(job.latest.read())


def test_hourly_summary(run_on, model, edge_dir):
    job = run_on("predict_requests", HourlySummaryJob, model)
    assert_same_rows(job.result(), run_sql(edge_dir, replay_sql.HOURLY_SUMMARY_SQL))
    assert job.sums.read().groupBy("hour_start").count().filter("count > 1").count() > 0


def test_response_log_preserves_existing_responses_after_model_change(
    spark, model, edge_dir, tmp_path
):
    key_by_table = {"predict_requests": "request_id", "batch_requests": "batch_id"}

    def write_chunk(chunk_name, remainders):
        for table_name, key in key_by_table.items():
            rows = [row for row in TABLES[table_name] if row[key] % 4 in remainders]
            write_rows(
                tmp_path / table_name / f"{chunk_name}.parquet", table_name, rows
            )

    def read_stream():
        return union_request_streams(
            *(
                watch_parquet_folder(
                    spark, str(tmp_path / name), INPUT_SCHEMAS[name], 1
                )
                for name in key_by_table
            )
        )

    def run(serving_model, *chunk_remainders):
        chunk_writers = [
            partial(write_chunk, f"{serving_model.version}-{n}", remainders)
            for n, remainders in enumerate(chunk_remainders)
        ]
        return run_with_injected_failure(
            partial(ResponseLogJob, spark, str(tmp_path / "out"), serving_model),
            read_stream,
            chunk_writers,
        ).result()

    initial_rows = run(model, {2}, {0, 2}).collect()
    log_df = run(ChurnModel("next", 0.0, (), ()), {0, 3}, {0, 1, 2})
    assert sorted(log_df.filter("model_version = '1.0.0'").collect()) == sorted(
        initial_rows
    )
    assert max(row.scored_at for row in initial_rows) < min(
        row.scored_at for row in set(log_df.collect()) - set(initial_rows)
    )

    expected_sql = f"""
        SELECT source, request_id, position, customer_id, if(request_id % 2 = 0, churn_probability, 0.5) AS served,
               served > threshold AS prediction, threshold, if(request_id % 2 = 0, '1.0.0', 'next') AS model_version
        FROM (SELECT 'single' AS source, 0 AS position, * FROM ({replay_sql.PREDICTIONS_SQL}) UNION ALL BY NAME
              SELECT 'batch' AS source, batch_id AS request_id, * FROM ({serving_sql.MEMBER_PREDICTIONS}))"""
    actual_df = log_df.drop("scored_at").withColumnRenamed(
        "churn_probability", "served"
    )
    assert_same_rows(actual_df, run_sql(edge_dir, expected_sql))


def test_response_log_deduplicates_edge_case_requests_without_shuffling_timestamps(
    spark, model, edge_dir, tmp_path
):
    # Duplicate every edge case, including empty batches and null bodies, customers and thresholds.
    rows_by_table = {
        table_name: TABLES[table_name] * 2
        for table_name in ("predict_requests", "batch_requests")
    }
    for table_name, rows in rows_by_table.items():
        write_rows(tmp_path / table_name / "0.parquet", table_name, rows)
    stream_df = union_request_streams(
        *(
            watch_parquet_folder(spark, str(tmp_path / name), INPUT_SCHEMAS[name], 1)
            for name in rows_by_table
        )
    )
    job = ResponseLogJob(spark, str(tmp_path / "out"), model)
    with patch(
        "riskloom.streaming.service.once_per_request", side_effect=once_per_request
    ) as deduplicate_spy:
        log_df = job.catch_up(stream_df).drop("scored_at")
    assert "sent_at" not in deduplicate_spy.call_args.args[0].columns

    single_requests_df = log_df.filter("source = 'single' AND position = 0").drop(
        "source", "position"
    )
    assert_same_rows(single_requests_df, run_sql(edge_dir, replay_sql.PREDICTIONS_SQL))
    batch_members_df = (
        log_df.filter("source = 'batch'")
        .drop("source")
        .withColumnRenamed("request_id", "batch_id")
    )
    assert_same_rows(
        batch_members_df, run_sql(edge_dir, serving_sql.MEMBER_PREDICTIONS)
    )


def test_group_rates(run_on, edge_dir):
    job = run_on("bureau_scores", GroupRatesJob)
    assert_same_rows(job.result(), run_sql(edge_dir, evaluation_sql.GROUP_RATES))


def test_job_with_trigger_interval_keeps_processing_new_files(
    spark, edge_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    job = GroupRatesJob(spark, str(tmp_path / "out"))
    scores = TABLES["bureau_scores"]
    query = job.start(
        watch_parquet_folder(
            spark, str(tmp_path / "in"), INPUT_SCHEMAS["bureau_scores"], 1
        ),
        "1 second",
    )
    try:
        for chunk_index in range(2):
            write_rows(
                tmp_path / "upload.parquet", "bureau_scores", scores[chunk_index::2]
            )
            (tmp_path / "upload.parquet").rename(tmp_path / f"in/{chunk_index}.parquet")
            # Wait twice: the first call may return based on a directory listing taken just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), run_sql(edge_dir, evaluation_sql.GROUP_RATES))


def test_raw_ingest(spark, tmp_path):
    (tmp_path / "in").mkdir()
    renamed_lines = (
        {**line, "file_name": line["file_name"][0] + ".csv"} for line in CSV_LINES
    )
    lines = [
        line
        for line in renamed_lines
        if line["file_name"] in ("a.csv", "b.csv", "o.csv")
    ]
    chunk_writers = [
        partial(
            (tmp_path / "in" / file_name).write_bytes,
            "\n".join(line["line_text"] for line in file_lines).encode(),
        )
        for file_name, file_lines in groupby(lines, lambda line: line["file_name"])
    ]
    read_stream = partial(watch_csv_folder, spark, str(tmp_path / "in"), 1)
    job = run_with_injected_failure(
        partial(RawIngestJob, spark, str(tmp_path / "out")), read_stream, chunk_writers
    )

    archive_dir = write_inputs(tmp_path / "archive", credit_csv_lines=lines)
    assert_same_rows(
        job.result().drop("line_no", "delivered_at"),
        run_sql(archive_dir, replay_sql.INGESTED_RECORDS_SQL),
    )
    assert_same_rows(
        job.rejects.read().drop("batch_no"),
        run_sql(archive_dir, ingest_sql.REJECTED_LINES),
    )


def test_streamed_application_scores_match_reference_model(spark, small_dir):
    train_pdf = brute_force.filter_trainable(brute_force.read(small_dir, "credit_raw"))
    applications_pdf = (
        brute_force.read(small_dir, "credit_applications")
        .query("18 <= age <= 120")
        .sort_values("application_id")
    )
    scores = (
        replay.stream_application_scoring(spark, small_dir)
        .orderBy("application_id")
        .toArrow()
    )
    assert column(scores, "submitted_at") == applications_pdf["submitted_at"].tolist()
    expected = brute_force.NewtonLogisticRegression(train_pdf).predict(applications_pdf)
    assert column(scores, "probability") == pytest.approx(expected, rel=1e-3, abs=1e-12)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_streams_entire_table_in_multiple_micro_batches(spark, tmp_path, files):
    scores = TABLES["bureau_scores"]
    for n in range(files):
        write_rows(
            f"{get_input_path(str(tmp_path), 'bureau_scores')}/{n}.parquet",
            "bureau_scores",
            scores[n::files],
        )
    query = GroupRatesJob(spark, str(tmp_path / "out")).start(
        replay.replay_as_stream(spark, str(tmp_path), "bureau_scores")
    )
    query.awaitTermination()
    assert len(query.recentProgress) == replay.DEFAULT_NUM_CHUNKS
    rates_df = GroupRatesJob(spark, str(tmp_path / "out")).result()
    assert_same_rows(
        rates_df,
        run_sql(
            write_inputs(tmp_path / "whole", bureau_scores=scores),
            evaluation_sql.GROUP_RATES,
        ),
    )
