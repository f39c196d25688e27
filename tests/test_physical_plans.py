"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from riskloom.plans import evaluation, preprocessing, serving, warehouse
from riskloom.session import session_settings
from tests.support import get_executed_plan

# The JVM does not JIT-compile methods above this bytecode size, and interpreting them is many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with session_settings(spark, settings):
        yield


def get_max_method_size(spark, df):
    debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_executed_plan(warehouse.class_balance(spark, tiny_dir))
    assert "ReadSchema: struct<seriousdlqin2yrs:int,age:int>" in plan
    assert "GreaterThanOrEqual(age,18), LessThanOrEqual(age,120)" in plan
    assert "EqualTo(holdout,valid)" in get_executed_plan(
        evaluation.threshold_for_recall(spark, tiny_dir)
    )


def test_score_curve_queries_scan_input_once(spark, tiny_dir):
    for query in (evaluation.pr_curve, evaluation.evaluate_at_threshold):
        assert get_executed_plan(query(spark, tiny_dir)).count("FileScan") == 1


def test_batch_summary_prunes_undeclared_nested_fields(spark, tiny_dir):
    (read_schema,) = re.findall(
        "ReadSchema: .*", get_executed_plan(serving.batch_summary(spark, tiny_dir))
    )
    assert "complain" in read_schema and "cashbackamount" not in read_schema


@pytest.mark.parametrize(
    ("query", "ordered_by", "slice_key"),
    [
        (evaluation.pr_curve, "score#", "_slice#"),
        (preprocessing.stratified_split, "_draw#", "_cell#"),
    ],
)
def test_row_level_windows_are_partitioned_by_bucket(
    spark, tiny_dir, query, ordered_by, slice_key
):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_executed_plan(query(spark, tiny_dir)),
    )
    row_level_windows = [window for window in windows if ordered_by in window]
    assert row_level_windows and all(
        slice_key in window for window in row_level_windows
    )
