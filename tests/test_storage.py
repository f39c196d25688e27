import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators import joins
from riskloom.plans import ingest_sql
from riskloom.plans.datasets import load_delivered_lines
from riskloom.plans.ingest import MergedRawLayer
from riskloom.session import session_settings
from riskloom.sources.merge import (
    MergeOnReadTable,
    DeduplicatedTable,
    compute_spans_by_condition,
)
from riskloom.sources.scratch import (
    cached,
    materialize,
    make_scratch_folder,
    scratch_scope,
    prepare_checkpoint_folder,
)
from riskloom.sources.table import ParquetTable
from tests.support import assert_same_rows, get_executed_plan, make_df, records, run_sql

OUTLIER_ID = 50_000_000
VERSIONED_SCHEMA = {"id": "bigint", "version": "int"}


@pytest.fixture
def latest(spark, tmp_path):
    return MergeOnReadTable(spark, str(tmp_path), VERSIONED_SCHEMA, ["id"], ["version"])


@pytest.fixture
def open_unique(spark, tmp_path):
    return lambda: DeduplicatedTable(
        spark,
        str(tmp_path),
        VERSIONED_SCHEMA | {"bucket": "int"},
        ["bucket"],
        key=["id"],
    ).create()


def load(spark, *rows):
    return make_df(spark, rows, **VERSIONED_SCHEMA).withColumn(
        "bucket", (F.col("id") >= OUTLIER_ID).cast("int")
    )


def collect_id_versions(table):
    return sorted(table.read().select("id", "version").collect())


def count_rows_per_file(folder):
    return {path: pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")}


def test_upsert_keeps_highest_version(spark, latest):
    latest.upsert(load(spark, (1, 5), (2, 5), (OUTLIER_ID, 5)))
    latest.upsert(load(spark, (1, 4), (2, 7), (2, 6), (3, 1)))
    assert collect_id_versions(latest) == [(1, 5), (2, 7), (3, 1), (OUTLIER_ID, 5)]


def test_sparse_upsert_does_not_rewrite_existing_files(spark, latest, tmp_path):
    latest.upsert(load(spark, *((n * 1000, 1) for n in range(20_000))))
    counts_before = count_rows_per_file(tmp_path)
    latest.upsert(load(spark, *[(n * 1_000_000, 2) for n in range(20)] * 3))
    counts_after = count_rows_per_file(tmp_path)
    assert (
        counts_before.items() <= counts_after.items()
        and sum(counts_after.values()) == 20_020
    )

    expected = collect_id_versions(latest)
    latest.compact()
    assert (
        collect_id_versions(latest) == expected
        and sum(count_rows_per_file(tmp_path).values()) == len(expected) == 20_000
    )


def test_interrupted_compaction_does_not_lose_data(spark, latest, monkeypatch):
    latest.upsert(load(spark, (1, 1), (2, 1)))
    original_replace = ParquetTable.replace

    def fail_after_partial_replace(self, df):
        original_replace(self, df.filter("id = 2"))
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(ParquetTable, "replace", fail_after_partial_replace)
        latest.compact()
    assert collect_id_versions(latest) == [(1, 1), (2, 1)]

    latest.upsert(load(spark, (2, 2), (OUTLIER_ID, 1)))
    latest.compact()
    assert collect_id_versions(latest) == [(1, 1), (2, 2), (OUTLIER_ID, 1)]


@pytest.mark.parametrize("max_broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
@pytest.mark.parametrize("reopened", [False, True])
def test_insert_new_skips_existing_keys(
    spark, open_unique, monkeypatch, reopened, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    table = open_unique()
    for rows in ([(1, 1)], [(1, 1), (2, 1)], [], [(0, 1), (2, 1), (OUTLIER_ID, 1)]):
        (open_unique() if reopened else table).insert_new(load(spark, *rows))
    assert collect_id_versions(table) == [(0, 1), (1, 1), (2, 1), (OUTLIER_ID, 1)]


def test_insert_new_never_shuffles_existing_ids_and_skips_scan_for_increasing_ids(
    spark, open_unique, monkeypatch
):
    table, plans = open_unique(), []
    table.insert_new(load(spark, *((n, 1) for n in range(1000))))
    monkeypatch.setattr(
        ParquetTable, "append", lambda _, df: plans.append(get_executed_plan(df))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.insert_new(load(spark, (990, 1), (1000, 1)))
        table.insert_new(load(spark, (1001, 1), (OUTLIER_ID, 1)))
    overlapping_ids_plan, new_ids_plan = plans
    assert re.findall(r"Exchange \w+partitioning\((\w+)", overlapping_ids_plan) == [
        "bucket"
    ]
    assert "GreaterThanOrEqual(id,990), LessThanOrEqual(id,999)" in overlapping_ids_plan
    assert "parquet" not in new_ids_plan


def test_spans_by_condition_match_filtered_spans_with_nulls_and_duplicates(
    spark, open_unique
):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (7, 1, 0),
        (4, 2, 0),
        (None, 1, 0),
        (None, 2, 1),
        (9, None, 2),
        (5, 1, None),
    ]
    df = make_df(spark, rows, **VERSIONED_SCHEMA, bucket="int")
    table = open_unique()
    conditions = [F.col("version") == version for version in (1, 2, 3)]
    expected = [{0: [1, 7], None: [5, 5]}, {0: [4, 4], 1: [None, None]}, {}]
    assert (
        compute_spans_by_condition(df, "bucket", "id", *conditions)
        == [table.spans(df.filter(condition)) for condition in conditions]
        == expected
    )
    assert compute_spans_by_condition(df.limit(0), "bucket", "id", *conditions) == [
        {},
        {},
        {},
    ]


def test_uncommitted_output_from_killed_append_is_never_published(spark, open_unique):
    table = open_unique()
    stale_task_dir = Path(
        table.path, "_temporary/0/task_202503010000_0001_m_000000/bucket=0"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [1], "version": pa.array([1], pa.int32())}),
        stale_task_dir / "part-00000.parquet",
    )
    table.insert_new(load(spark, (1, 1)))
    assert collect_id_versions(table) == [(1, 1)]


def test_raw_layer_merge_is_idempotent_and_order_independent(spark, edge_dir, tmp_path):
    lines_df = load_delivered_lines(spark, edge_dir)
    for file_filter in (
        "file_name > 'c'",
        "file_name = 'a.csv'",
        "file_name <> 'a.csv'",
        "file_name < 'c'",
    ):
        raw_layer = MergedRawLayer(spark, str(tmp_path))
        raw_layer.merge(lines_df.filter(file_filter))
    assert_same_rows(
        raw_layer.records.read(), run_sql(edge_dir, ingest_sql.LATEST_RECORDS)
    )
    assert_same_rows(
        raw_layer.rejects.read(), run_sql(edge_dir, ingest_sql.REJECTED_LINES)
    )


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_dir = prepare_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    def create_folder():
        return Path(make_scratch_folder(spark).removeprefix("file:"))

    unscoped_dir = create_folder()
    with scratch_scope(spark):
        outer_dir = create_folder()
        with pytest.raises(InterruptedError), scratch_scope(spark):
            (inner_dir,) = run_concurrently(spark, create_folder)
            raise InterruptedError
        assert outer_dir.exists() and not inner_dir.exists()
    assert (
        unscoped_dir.exists()
        and create_folder().parent == unscoped_dir.parent
        and not outer_dir.exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        prepare_checkpoint_folder(session)


def test_cached_unpersists_on_failure(spark):
    df = spark.range(17)
    with pytest.raises(InterruptedError), cached(df):
        raise InterruptedError
    assert not df.storageLevel.useMemory
