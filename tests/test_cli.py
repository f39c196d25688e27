import shutil

import pytest

from riskloom import cli
from riskloom.catalog import QUERIES
from riskloom.sources.inputs import get_input_path
from tests.edge_cases import HEADER, csv_line


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options):
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_text("\n".join([HEADER, *map(csv_line, range(100))]))
    return tmp_path / "csv"


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"  {name}\n      {query.__doc__.splitlines()[0]}" in help_text
        for name, query in QUERIES.items()
    )


def test_query_writes_output_and_rejects_overwrite(run, spark, edge_dir, tmp_path):
    assert "|pct|" in run(
        "query", "class_balance", data_dir=edge_dir, output=tmp_path / "out"
    )
    with pytest.raises(SystemExit, match="1"):
        run("query", "age_distribution", data_dir=edge_dir, output=tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


@pytest.mark.parametrize(
    ("command", "target", "shown"),
    [
        ("build-warehouse", "root", "|class_balance|1|25|25.0000|"),
        ("inspect-deliveries", None, "|a.csv|3|age|bigint|100|0|79.0|"),
        ("prepare-frame", "output", "|train|70|"),
        ("export-frame", None, "|valid|15|"),
        ("assess-model", "output", "|tpr_diff|"),
    ],
)
def test_csv_commands_print_expected_output(
    run, csv_folder, tmp_path, command, target, shown
):
    assert shown in run(
        command, csv_folder=csv_folder, **({target: tmp_path / "out"} if target else {})
    )


def test_incremental_merge_propagates_correction_to_layers(
    run, spark, csv_folder, tmp_path
):
    (tmp_path / "correction.csv").write_text(
        f"{HEADER}\n{csv_line(1, seriousdlqin2yrs=1)}"
    )
    for delivery_path in (csv_folder, tmp_path / "correction.csv"):
        run("merge-deliveries", csv_folder=delivery_path, root=tmp_path)
    assert "|class_balance|1|26|26.0000|" in run("refresh-layers", root=tmp_path)
    run("compact-deliveries", root=tmp_path)
    assert spark.read.parquet(str(tmp_path / "raw/credit_merged/loads")).count() == 100


def test_decide_applications_uses_assessed_model(run, csv_folder, edge_dir, tmp_path):
    run("assess-model", csv_folder=csv_folder, output=tmp_path)
    paths = {
        "source": get_input_path(edge_dir, "credit_applications"),
        "model_folder": tmp_path / "model",
    }
    assert "|bad_age|NULL|" in run("decide-applications", **paths, output=tmp_path)


def test_rejects_source_with_missing_columns(run, capsys, edge_dir, tmp_path):
    with pytest.raises(SystemExit, match="1"):
        run(
            "cross-validate",
            source=get_input_path(edge_dir, "credit_raw"),
            output=tmp_path,
        )
    assert "lacks the columns application_id, submitted_at" in capsys.readouterr().err


def test_trained_model_scores_csv_file_and_stream(
    run, spark, csv_folder, edge_dir, tmp_path
):
    assert "|70|15|15|12|" in run(
        "train-baseline", csv_folder=csv_folder, model_folder=tmp_path / "model"
    )
    run(
        "score-applicants",
        source=csv_folder / "a.csv",
        model_folder=tmp_path / "model",
        output=tmp_path,
    )
    assert (
        spark.read.parquet(str(tmp_path / "scores"))
        .filter("probability BETWEEN 0 AND 1")
        .count()
        == 100
    )

    (tmp_path / "in").mkdir()
    shutil.copy(get_input_path(edge_dir, "credit_applications"), tmp_path / "in")
    paths = {
        "source": tmp_path / "in",
        "model_folder": tmp_path / "model",
        "output": tmp_path / "live",
    }
    assert "|0|2025-03-0100:00:00|18-24|0." in run("stream-applications", **paths)


def test_cross_validate_prints_mean_roc_auc(run, edge_dir, tmp_path):
    source = get_input_path(edge_dir, "credit_applications")
    assert "|mean_roc_auc|" in run(
        "cross-validate", source=source, output=tmp_path, folds=2
    )


@pytest.mark.parametrize(
    ("command", "table", "shown"),
    [
        ("score-customers", "customer_features", "|invalid|6|"),
        ("score-requests", "predict_requests", "|bad_threshold|5|"),
        ("score-batches", "batch_requests", "|45|0.6|667|"),
    ],
)
def test_churn_commands_print_expected_output(
    run, edge_dir, tmp_path, command, table, shown
):
    paths = {
        "source": get_input_path(edge_dir, table),
        "terms": get_input_path(edge_dir, "model_terms"),
        "output": tmp_path,
    }
    assert shown in run(command, **paths, model_version="2.0.0")


@pytest.mark.parametrize(
    ("option", "message"),
    [({"threshold": 2}, "0 and 1"), ({"model_version": 9}, "version 9")],
)
def test_invalid_option_exits_with_error_message(
    run, capsys, edge_dir, tmp_path, option, message
):
    paths = {
        "source": get_input_path(edge_dir, "customer_features"),
        "terms": get_input_path(edge_dir, "model_terms"),
    }
    with pytest.raises(SystemExit, match="1"):
        run("score-customers", **paths, output=tmp_path, **option)
    assert message in capsys.readouterr().err


def test_stream_rejects_output_inside_source_directory(run, capsys, csv_folder):
    with pytest.raises(SystemExit, match="1"):
        run("stream-deliveries", source=csv_folder, output=csv_folder / "raw")
    assert "overlaps" in capsys.readouterr().err and not (csv_folder / "raw").exists()


def test_streams_process_available_data_and_stop(run, edge_dir, csv_folder, tmp_path):
    for table in ("predict_requests", "batch_requests", "bureau_scores"):
        (tmp_path / table).mkdir()
        shutil.copy(get_input_path(edge_dir, table), tmp_path / table)
    service_paths = {
        "source": tmp_path / "predict_requests",
        "terms": get_input_path(edge_dir, "model_terms"),
    }
    assert "|999|115|" in run(
        "stream-service", job="latest", **service_paths, output=tmp_path / "latest"
    )
    assert "|999|115|" in run("compact-latest", output=tmp_path / "latest")
    log_paths = {
        "requests": service_paths["source"],
        "batches": tmp_path / "batch_requests",
        "terms": service_paths["terms"],
    }
    assert "|2.0.0|" in run(
        "stream-answers",
        **log_paths,
        output=tmp_path / "answers",
        model_version="2.0.0",
    )
    assert "|constant|18-24|24|" in run(
        "stream-fairness", source=tmp_path / "bureau_scores", output=tmp_path / "rates"
    )
    assert "|a.csv|2|" in run(
        "stream-deliveries", source=csv_folder, output=tmp_path / "raw"
    )
