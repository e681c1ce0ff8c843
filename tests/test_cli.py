"""Test that each CLI subcommand runs its job, writes the result and prints a summary."""

import pytest

from tests.support import assert_matches_sql
from vitalpanel.cli import main
from vitalpanel.plans.catalog import get_reference_sql
from vitalpanel.plans.inputs import restore_inbox
from vitalpanel.sources.store import Store


@pytest.fixture(scope="module")
def inbox(spark, odd_data):
    return restore_inbox(spark, odd_data)


@pytest.mark.parametrize(
    ("command", "table", "printed"),
    [
        (["analyse"], "pie_charts", "outlier_race"),
        (["regress", "--penalty", "0.1", "--seed", "1"], "predictions", "intercept"),
        (["regress", "--features", "raw"], "predictions", "intercept"),
        (["load"], "quarantine", "rows_unreadable"),
    ],
)
def test_jobs_on_csv_files(spark, inbox, tmp_path, capsys, command, table, printed):
    main([*command, inbox, str(tmp_path)])
    assert printed in capsys.readouterr().out
    assert not Store(spark, str(tmp_path)).read_latest(table).isEmpty()


def test_stream_load(spark, odd_data, inbox, tmp_path):
    main(["stream", "load", inbox, str(tmp_path), "--batch-bytes", "20000"])
    store = Store(spark, str(tmp_path / "tables"))
    assert store.last_number() > 0
    assert_matches_sql(
        store.read("loaded"), get_reference_sql("stream_csv_load"), odd_data
    )


def test_stream_alerts(spark, odd_data, tmp_path):
    command = [
        "stream",
        "alerts",
        f"{odd_data}/mortality_revisions.parquet",
        str(tmp_path),
    ]
    with pytest.raises(SystemExit, match="needs --records"):
        main(command)
    main([*command, "--records", f"{odd_data}/mortality_records.parquet"])
    alerts_df = Store(spark, str(tmp_path / "tables")).read("alerts")
    assert_matches_sql(alerts_df, get_reference_sql("stream_outlier_alerts"), odd_data)


def test_revise(spark, odd_data, tmp_path):
    input_paths = [
        f"{odd_data}/mortality_{name}.parquet" for name in ("records", "revisions")
    ]
    main(["revise", *input_paths, str(tmp_path)])
    records_df = Store(spark, str(tmp_path / "records")).read_latest("records")
    assert_matches_sql(records_df, get_reference_sql("merge_revisions"), odd_data)


def test_train_then_score(spark, odd_data, tmp_path, capsys):
    model_path = str(tmp_path / "model")
    requests_path = f"{odd_data}/scoring_requests.parquet"
    main(["train", f"{odd_data}/mortality_records.parquet", model_path])
    main(["score", model_path, requests_path, str(tmp_path / "answers")])
    assert "unknown_race" in capsys.readouterr().out
    main(["stream", "answers", requests_path, str(tmp_path), "--model", model_path])
    predictions_df = Store(spark, str(tmp_path / "tables")).read("predictions")
    assert_matches_sql(predictions_df, get_reference_sql("stream_scoring"), odd_data)


def test_promote(spark, odd_data, inbox, tmp_path, capsys):
    records_path = f"{odd_data}/mortality_records.parquet"
    model_path = str(tmp_path / "model")
    main(["train", records_path, model_path, "--penalty", "50"])
    main(["promote", records_path, inbox, model_path, str(tmp_path / "promotion")])
    assert "is_serving" in capsys.readouterr().out
    assert Store(spark, model_path).last_number() == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("clipping", "remaining"),
        ("effects", "areas"),
        ("sample", "rows"),
        ("area_models", "coefficients"),
        ("tuning", "coefficients"),
    ],
)
def test_study(spark, odd_data, tmp_path, name, table):
    main(["study", name, f"{odd_data}/mortality_records.parquet", str(tmp_path)])
    assert not Store(spark, str(tmp_path)).read_latest(table).isEmpty()


def test_query(spark, odd_data, tmp_path):
    output_path = str(tmp_path / "trend")
    main(["query", "yearly_means", odd_data, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), get_reference_sql("yearly_means"), odd_data
    )
