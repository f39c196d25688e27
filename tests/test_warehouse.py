import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from riskloom.operators.cleaning import first_free_id
from riskloom.operators.features import clip_outliers
from riskloom.operators.quality import compute_missing_rates, compute_label_distribution
from riskloom.plans import steps, warehouse
from riskloom.plans.datasets import load_keyed_raw_records
from riskloom.plans.warehouse import Warehouse, build_warehouse
from riskloom.schemas.credit import (
    BOUND_PREFIXES,
    FEATURES_LAYER_SCHEMA,
    LABEL,
    LOG_FEATURES,
    MISSING_FLAGS,
)
from riskloom.sources.inputs import get_input_path
from tests import brute_force
from tests.edge_cases import BORROWERS, HEADER, csv_line
from tests.support import assert_same_rows, column, make_df, records

MAX_ID = 2**63 - 1


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    layers = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    layers.build_cleaned(load_keyed_raw_records(spark, small_dir))
    layers.build_features()
    return layers


@pytest.fixture
def csv_folder(tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "\n".join([HEADER, *map(csv_line, range(50)), "1,2,3", csv_line(7, id="")])
    )
    return folder


def test_features_match_cleaned_rows_clipped_to_train_bounds(built):
    cleaned_pdf, (bounds,) = built.cleaned.read().toPandas(), records(
        built.clip_bounds.read()
    )
    features_pdf = built.features.read().toPandas()
    for name, prefix in BOUND_PREFIXES.items():
        low, high = cleaned_pdf.loc[cleaned_pdf["split"] == "train", name].quantile(
            [0.005, 0.995]
        )
        assert (bounds[f"{prefix}_lo"], bounds[f"{prefix}_hi"]) == pytest.approx(
            (low, high)
        )
        clipped_pdf = cleaned_pdf.assign(
            **{name: cleaned_pdf[name].fillna(low).clip(low, high)}
        )
        actual_pdf, expected_pdf = (
            pdf.sort_values(["id", "split", name])
            for pdf in (features_pdf, clipped_pdf)
        )
        assert actual_pdf[name].tolist() == pytest.approx(expected_pdf[name].tolist())
        assert actual_pdf[LOG_FEATURES[name]].tolist() == pytest.approx(
            np.log1p(expected_pdf[name].clip(lower=0)).tolist()
        )
    unclipped_columns = [
        name for name in built.cleaned.schema if name not in BOUND_PREFIXES
    ]
    assert_same_rows(
        built.features.read().select(unclipped_columns),
        built.cleaned.read().select(unclipped_columns),
    )


def test_features_layer_rebuild_is_deterministic(spark, small_dir, built):
    assert_same_rows(warehouse.features_layer(spark, small_dir), built.features.read())


def test_empty_raw_table_produces_empty_features_layer(spark, empty_dir):
    features_df = warehouse.features_layer(spark, empty_dir)
    assert features_df.isEmpty() and dict(features_df.dtypes) == FEATURES_LAYER_SCHEMA


def test_filter_split_matches_stored_train_split(spark, small_dir, built):
    train_df = built.cleaned.read().where("split = 'train'")
    columns = [LABEL, "age", "debtratio"]
    assert_same_rows(
        steps.filter_split(spark, small_dir).select(columns), train_df.select(columns)
    )


def test_cleaning_preserves_existing_ids_and_generates_unused_ids(small_dir, built):
    raw_pdf = brute_force.read(small_dir, "credit_raw")
    trainable_ids = brute_force.filter_trainable(raw_pdf)["id"]
    cleaned_id_counts = Counter(column(built.cleaned.read(), "id"))
    generated_id_counts = cleaned_id_counts - Counter(
        trainable_ids.dropna().astype(int)
    )
    assert cleaned_id_counts.total() == len(trainable_ids)
    assert (
        len(generated_id_counts)
        == generated_id_counts.total()
        == trainable_ids.isna().sum()
        > 0
    )
    assert not set(generated_id_counts) & set(raw_pdf["id"])


def test_backfill_assigns_distinct_ids_to_duplicates_with_null_id(spark, edge_dir):
    existing_ids = [row["id"] for row in BORROWERS if row.get("id") is not None]
    generated_ids = range(
        max(existing_ids) + 1,
        max(existing_ids) + 1 + len(BORROWERS) - len(existing_ids),
    )
    assert sorted(column(steps.backfill_id(spark, edge_dir), "id")) == sorted(
        [*existing_ids, *generated_ids]
    )


@pytest.mark.parametrize(
    ("ids", "first"),
    [
        ([], 1),
        ([-4, 9], 10),
        ([MAX_ID - 2], MAX_ID - 1),
        ([5, MAX_ID - 1], 6),
        ([MAX_ID], -MAX_ID - 1),
    ],
)
def test_first_free_id_finds_unused_range_within_bigint_bounds(spark, ids, first):
    assert (
        first_free_id(
            make_df(spark, [(value,) for value in [*ids, None, None]], id="bigint")
        )
        == first
    )


def test_duplicate_records_are_assigned_to_splits_independently(spark, edge_dir):
    duplicates_df = warehouse.cleaned_layer(spark, edge_dir).where("id = 104")
    assert len(set(column(duplicates_df, "split"))) > 1


@pytest.mark.parametrize(
    ("bounds", "keep_nulls", "clipped"),
    [
        ((1.0, 9.0), False, [1, 1, 5, 9]),
        ((1.0, 9.0), True, [None, 1, 5, 9]),
        ((None, None), False, [None, 0, 5, 12]),
    ],
)
def test_clip_outliers_handles_nulls(spark, bounds, keep_nulls, clipped):
    df = make_df(spark, [(None,), (0.0,), (5.0,), (12.0,)], x="double")
    assert column(clip_outliers(df, {"x": bounds}, keep_nulls), "x") == clipped


def test_reports_round_half_up(spark):
    schema = dict.fromkeys([LABEL, *MISSING_FLAGS.values()], "int")
    df = make_df(spark, [(1, 1, 0), *[(0, 0, 1)] * 31], **schema)
    assert [str(pct) for pct in column(compute_label_distribution(df), "pct")] == [
        "96.88",
        "3.13",
    ]
    assert [str(rate) for rate in compute_missing_rates(df).first()] == [
        "0.0313",
        "0.9688",
    ]


@pytest.mark.parametrize(
    ("name", "value"), [("split", "valid"), (LABEL, 1), ("age_group", "65+")]
)
def test_filtered_read_prunes_partitions(spark, built, tmp_path, name, value):
    features_table = Warehouse(spark, str(tmp_path)).features
    features_table.replace(built.features.read())
    for path in Path(features_table.path).rglob("*.parquet"):
        if f"{name}={value}" not in path.parts:
            # Corrupt the file so the read fails unless its partition is pruned.
            path.write_text("unreadable")
    filtered_df = features_table.read().where(f"{name} = '{value}'")
    assert_same_rows(
        filtered_df,
        [row for row in records(built.features.read()) if row[name] == value],
    )


def test_rerun_after_failure_rebuilds_complete_tables_and_preserves_input(
    spark, csv_folder, tmp_path, monkeypatch
):
    input_bytes = (csv_folder / "a.csv").read_bytes()
    layers = Warehouse(spark, str(tmp_path))
    expected_reports = records(build_warehouse(spark, str(csv_folder), str(tmp_path)))
    expected_features = records(layers.features.read())

    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(Warehouse, "build_features", lambda _: 1 / 0)
        build_warehouse(spark, str(csv_folder), str(tmp_path), seed=1)

    assert_same_rows(
        build_warehouse(spark, str(csv_folder), str(tmp_path)), expected_reports
    )
    assert_same_rows(layers.features.read(), expected_features)
    assert [table.read().count() for table in layers.tables] == [51, 1, 51, 1, 51]
    assert layers.raw.rejects.read().first() == (
        "a.csv",
        52,
        "field_count",
        None,
        "1,2,3",
    )
    assert [path.read_bytes() for path in csv_folder.iterdir()] == [input_bytes]


@pytest.mark.parametrize(
    "inside_root", ["", "raw", "raw/credit", "features/credit/new"]
)
def test_rejects_input_path_overlapping_table_path(spark, tmp_path, inside_root):
    with pytest.raises(ValueError, match="overlaps"):
        build_warehouse(spark, str(tmp_path / inside_root), str(tmp_path))


def test_seeded_split_is_independent_of_table_location(spark, tiny_dir, tmp_path):
    source_path = get_input_path(tiny_dir, "credit_raw")
    shutil.copy(source_path, tmp_path)
    assert_same_rows(
        steps.filter_split(spark, str(tmp_path)), steps.filter_split(spark, tiny_dir)
    )

    folders = [str(tmp_path / "a"), str(tmp_path / "b c" / "ü")]
    for folder in folders:
        Path(get_input_path(folder, "credit_raw")).mkdir(parents=True)
        for file_name in ("one.parquet", "two.parquet"):
            shutil.copy(
                source_path, Path(get_input_path(folder, "credit_raw"), file_name)
            )
    assert set(column(load_keyed_raw_records(spark, folders[1]), "file_name")) == {
        "/one.parquet",
        "/two.parquet",
    }
    assert_same_rows(*(steps.filter_split(spark, folder) for folder in folders))
