"""Test the batch jobs end to end, including interruptions and reruns."""

import random
import re
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.made_up import HEADER, START, generate_edge_case_tables, write_data_dir
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    run_sql_to_pandas,
)
from vitalpanel.columns import MEASURE_COLUMNS
from vitalpanel.jobs.analysis import run_analysis
from vitalpanel.jobs.group_means import GroupMeans
from vitalpanel.jobs.loading import ingest_new_files
from vitalpanel.jobs.regression import RegressionSettings, run_regression
from vitalpanel.jobs.revising import RecordTable
from vitalpanel.jobs.scoring import score_requests
from vitalpanel.jobs.studies import run_study
from vitalpanel.plans.catalog import get_reference_sql
from vitalpanel.plans.inputs import restore_inbox
from vitalpanel.plans.models import regression_job
from vitalpanel.plans.summaries import analysis_report_job
from vitalpanel.regression.features import NORMALISED_FEATURES, RAW_FEATURES
from vitalpanel.regression.predictor import Predictor
from vitalpanel.sources.store import Store
from vitalpanel.sources.tables import (
    RECORD_SCHEMA,
    REVISION_SCHEMA,
    read_records,
    read_requests,
    read_revisions,
    create_small_table,
)


def fetch_sql_rows(query_name: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_reference_sql(query_name)).fetchall()


@pytest.fixture
def lines_as_records(data, tmp_path) -> str:
    """Return a data directory with the CSV lines as records, so the reference SQL can query them."""
    lines = enumerate(fetch_sql_rows("csv_scan", data))
    records = [(record_id, None, *line[1:], START, START) for record_id, line in lines]
    return write_data_dir(tmp_path / "records", mortality_records=records)


def compute_expected_metrics(data_dir: str) -> list[tuple]:
    metrics = []

    def add_metrics(section, values, labels, year=None, race=None, sex=None):
        for (measure, statistic), value in zip(labels, values, strict=True):
            metric_value = None if value is None else float(value)
            metrics.append((section, year, race, sex, measure, statistic, metric_value))

    reversed_measures = MEASURE_COLUMNS[::-1]
    summary_stats = ("count", "mean", "stddev", "min", "max")
    mean_stddev_labels = [
        (measure, statistic)
        for statistic in ("mean", "stddev")
        for measure in MEASURE_COLUMNS
    ]
    add_metrics(
        "counts",
        *fetch_sql_rows("row_counts", data_dir),
        [(None, "read"), (None, "kept")],
    )
    for section, query_name in (
        ("describe", "describe_measures"),
        ("outliers", "describe_outliers"),
    ):
        for measure, *values in fetch_sql_rows(query_name, data_dir):
            add_metrics(
                section,
                values[:5],
                [(measure, statistic) for statistic in summary_stats],
            )
    for year, *values, _ in fetch_sql_rows("yearly_means", data_dir):
        add_metrics(
            "year",
            values,
            [(measure, "mean") for measure in reversed_measures],
            year=year,
        )
    min_max_labels = [
        (measure, statistic)
        for measure in reversed_measures
        for statistic in ("min", "max")
    ]
    add_metrics(
        "year_extremes", *fetch_sql_rows("yearly_extremes", data_dir), min_max_labels
    )
    for dimension, category, *values, _ in fetch_sql_rows("category_stats", data_dir):
        add_metrics(dimension, values, mean_stddev_labels, **{dimension: category})
    for race, sex, *values, _ in fetch_sql_rows("race_sex_stats", data_dir):
        add_metrics("race_sex", values, mean_stddev_labels, race=race, sex=sex)
    for dimension, category, *values, _ in fetch_sql_rows("outlier_shares", data_dir):
        labels = [(None, "count"), (None, "percent")]
        add_metrics(f"outlier_{dimension}", values, labels, **{dimension: category})
    return metrics


def test_report_metrics_match_individual_queries(spark, data, lines_as_records):
    assert_rows_equal(
        analysis_report_job(spark, data), compute_expected_metrics(lines_as_records)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("data", ["odd_data"], indirect=True)
def test_report_metrics_with_large_table_plans(spark, data, lines_as_records):
    assert_rows_equal(
        analysis_report_job(spark, data), compute_expected_metrics(lines_as_records)
    )


def test_report_writes_all_tables_sorted(spark, data, lines_as_records, tmp_path):
    report = run_analysis(spark, restore_inbox(spark, data), str(tmp_path / "report"))

    def read_in_file_order(table: str) -> list:
        files = sorted(report.read_latest(table).inputFiles())
        return [row for file in files for row in spark.read.parquet(file).collect()]

    preview_counts = [
        len(read_in_file_order(f"preview_{name}")) for name in ("read", "kept", "year")
    ]
    assert preview_counts == [20, 20, 30]
    assert read_in_file_order("preview_year") == read_in_file_order("year")[:30]
    for table in ("year", "race", "sex", "race_sex", "outlier_rows"):
        sort_keys = [(row[0] is not None, row[0]) for row in read_in_file_order(table)]
        assert sort_keys == sorted(sort_keys)
    counts = [row.row_count for row in read_in_file_order("outlier_race")]
    assert counts == sorted(counts, reverse=True)
    outliers = [row[1:-1] for row in fetch_sql_rows("sigma_outliers", lines_as_records)]
    assert_rows_equal(read_in_file_order("outlier_rows"), outliers)
    for chart, name in (
        ("line", "line_series"),
        ("bar", "bar_matrix"),
        ("pie", "pie_slices"),
    ):
        assert_matches_sql(
            report.read_latest(f"{chart}_charts"),
            get_reference_sql(name),
            lines_as_records,
        )


def test_regression_predictions_match_single_near_optimal_model(
    spark, data, lines_as_records
):
    result_pdf = regression_job(spark, data).toPandas()
    input_cols = [*RAW_FEATURES, "label"]
    usable_pdf = run_sql_to_pandas("usable_records", lines_as_records)
    assert_rows_equal(
        result_pdf[input_cols].to_numpy(float), usable_pdf[input_cols].to_numpy(float)
    )

    is_train = (result_pdf.split == "train").to_numpy()
    assert is_train.mean() == pytest.approx(
        0.7, abs=4 * np.sqrt(0.21 / len(result_pdf))
    )
    x_raw, y = brute_force.to_feature_label_arrays(result_pdf, RAW_FEATURES)
    x = x_raw / np.linalg.norm(x_raw, axis=1, keepdims=True)
    weights = np.linalg.lstsq(
        np.column_stack([x, np.ones(len(y))]), result_pdf.prediction
    )[0]
    np.testing.assert_allclose(
        result_pdf.prediction, brute_force.predict(x, weights), atol=1e-7
    )
    train = x[is_train], y[is_train]
    min_objective = brute_force.objective(*train, brute_force.solve_elastic_net(*train))
    assert brute_force.objective(*train, weights) == pytest.approx(
        min_objective, rel=1e-4
    )
    np.testing.assert_allclose(
        result_pdf.residual, np.where(is_train, y - result_pdf.prediction, np.nan)
    )


@pytest.mark.parametrize("spark_ml", [False, True])
def test_regression_reports_run_summary_and_metrics(
    spark, odd_data, tmp_path, spark_ml
):
    settings = RegressionSettings(max_iterations=1, spark_ml=spark_ml)
    report = run_regression(
        spark, restore_inbox(spark, odd_data), str(tmp_path), settings
    )
    predictions_pdf = report.read_latest("predictions").toPandas()
    train_pdf = predictions_pdf[predictions_pdf.split == "train"]
    [run] = report.read_latest("run").collect()
    assert run.cleaned_count == len(fetch_sql_rows("stream_csv_load", odd_data))
    assert run.set_aside_count == report.read_latest("set_aside").count() > 0
    assert (run.train_count, run.test_count) == (
        len(train_pdf),
        len(predictions_pdf) - len(train_pdf),
    )
    assert run.iterations == report.read_latest("history").count() - 1 == 1
    mse = (train_pdf.residual**2).mean()
    expected_metrics = (
        "train",
        len(train_pdf),
        mse**0.5,
        mse,
        1 - mse / train_pdf.label.astype(float).var(ddof=0),
    )
    assert_rows_equal(
        report.read_latest("metrics").where("split = 'train'"), [expected_metrics]
    )
    preview_rows = report.read_latest("preview_features").collect()
    assert [row.norm_features.norm(2) for row in preview_rows] == pytest.approx(
        [1] * 20
    )


def test_training_data_accounts_for_every_cleaned_record(spark, odd_data, tmp_path):
    tables = run_study("training_data", read_records(spark, odd_data), str(tmp_path))
    usable_pdf = run_sql_to_pandas("usable_records", odd_data)
    for split, split_pdf in usable_pdf.groupby("split"):
        stored_rows = [
            (
                row.record_id,
                row.label,
                *row.features.toArray(),
                *row.norm_features.toArray(),
            )
            for row in tables[split].collect()
        ]
        expected_pdf = split_pdf[
            ["record_id", "label", *RAW_FEATURES, *NORMALISED_FEATURES]
        ]
        assert_rows_equal(stored_rows, expected_pdf.itertuples(index=False))
    cleaned_count = len(fetch_sql_rows("clean_records", odd_data))
    assert_rows_equal(
        tables["feature_counts"],
        [(cleaned_count, len(usable_pdf), tables["set_aside"].count())],
    )
    assert_matches_sql(
        tables["split_counts"], get_reference_sql("split_counts"), odd_data
    )


def test_interrupted_load_resumes_on_rerun(spark, odd_data, tmp_path, stop_at_commit):
    inbox = restore_inbox(spark, odd_data)
    output_path = str(tmp_path)
    with stop_at_commit(2):
        ingest_new_files(spark, inbox, output_path, files_per_commit=3)
    store = ingest_new_files(spark, inbox, output_path, files_per_commit=3)
    assert_matches_sql(
        store.read("ledger"), get_reference_sql("csv_load_job"), odd_data
    )
    assert_matches_sql(
        store.read("loaded"), get_reference_sql("stream_csv_load"), odd_data
    )
    quarantine_sql = f"""
        SELECT *, if(life_expectancy IS NULL, 'missing', 'unreadable') AS reason
        FROM ({get_reference_sql("csv_scan")}) WHERE TRY_CAST(life_expectancy AS FLOAT) IS NULL"""
    assert_matches_sql(store.read("quarantine"), quarantine_sql, odd_data)


def test_incremental_load_ingests_only_new_files(spark, odd_data, tmp_path):
    inbox = restore_inbox(spark, odd_data)
    output_path = str(tmp_path)
    ingest_new_files(spark, inbox, output_path)
    files_before = set(tmp_path.rglob("*"))
    ingest_new_files(spark, inbox, output_path)
    assert set(tmp_path.rglob("*")) == files_before

    Path(inbox, "file_id=50").mkdir()
    Path(inbox, "file_id=50", "late.csv").write_text(
        f"{HEADER}\n1950.5,Ash,Male,60,x\n"
    )
    store = ingest_new_files(spark, inbox, output_path)
    assert_rows_equal(
        store.read_latest("loaded"), [(50, 1950, "Ash", "Male", 60.0, None)]
    )
    assert_rows_equal(store.read_latest("ledger"), [(50, 1, 1, 0, 0, 1)])


def test_merge_handles_out_of_order_and_duplicate_revisions(spark, odd_data, tmp_path):
    revisions = generate_edge_case_tables()["mortality_revisions"]
    random.Random(1).shuffle(revisions)
    records = RecordTable(read_records(spark, odd_data), str(tmp_path / "records"))
    means = GroupMeans(records, str(tmp_path / "means"))
    initial_version = means.refresh()
    batches = [revisions[:200], revisions[150:400], revisions[400:], revisions[:300]]
    for batch_index, batch in enumerate(batches):
        records.apply(create_small_table(spark, batch, REVISION_SCHEMA))
        if batch_index != 1:
            means.refresh()
    assert_matches_sql(records.read(), get_reference_sql("merge_revisions"), odd_data)
    diff_df = means.compare(initial_version, means.refresh())
    assert_matches_sql(diff_df, get_reference_sql("refresh_group_means"), odd_data)
    null_key_revision_ids = {
        revision[:1] for revision in revisions if revision[1] is None
    }
    assert_rows_equal(records.set_aside().select("revision_id"), null_key_revision_ids)


def test_interrupted_merge_leaves_table_unchanged(
    spark, odd_data, tmp_path, stop_at_commit
):
    records = RecordTable(read_records(spark, odd_data), str(tmp_path))
    records.apply(read_revisions(spark, odd_data).where("revision_id < 100"))
    rows_before = records.read().collect()
    with stop_at_commit(1):
        records.apply(read_revisions(spark, odd_data))
    assert_rows_equal(records.read(), rows_before)
    records.apply(read_revisions(spark, odd_data))
    assert_matches_sql(records.read(), get_reference_sql("merge_revisions"), odd_data)


@pytest.mark.usefixtures("as_if_large")
def test_reading_revised_records_uses_scan_only_plan(spark, odd_data, tmp_path, capsys):
    records = RecordTable(read_records(spark, odd_data), str(tmp_path))
    records.apply(read_revisions(spark, odd_data))
    files_before = records.read().inputFiles()
    records.apply(read_revisions(spark, odd_data))
    records.read().explain()
    assert not re.search("Exchange|Join|Sort", capsys.readouterr().out)
    assert set(records.read().inputFiles()) == set(files_before)


def test_incremental_refresh_reads_only_changes(spark, odd_data, tmp_path, monkeypatch):
    records = RecordTable(read_records(spark, odd_data), str(tmp_path / "records"))
    means = GroupMeans(records, str(tmp_path / "means"))
    initial_version = means.refresh()
    records.apply(read_revisions(spark, odd_data))
    snapshot_files = {
        *records.read().inputFiles(),
        *records.read(initial_version).inputFiles(),
    }
    assert all(
        snapshot_files.isdisjoint(df.inputFiles())
        for df in records.changes(initial_version)
    )
    monkeypatch.delattr(RecordTable, "read")
    diff_df = means.compare(initial_version, means.refresh())
    assert_matches_sql(diff_df, get_reference_sql("refresh_group_means"), odd_data)


def test_deleting_last_record_leaves_empty_table(spark, tmp_path):
    initial_rows = [(1, 1, "2000", "Ash", "Male", "70", "900", START, START)]
    records = RecordTable(
        create_small_table(spark, initial_rows, RECORD_SCHEMA), str(tmp_path)
    )
    records.apply(
        create_small_table(spark, [(1, 1, START, True, *[None] * 6)], REVISION_SCHEMA)
    )
    assert records.read().isEmpty()


def test_means_are_exact_after_correcting_extreme_values(spark, tmp_path):
    measure_values = ["70.5", "NaN", "Infinity", "-Infinity", "3e38", "0"]
    group_key = ("2000", "Ash", "Male")
    initial_rows = [
        (n, 1, *group_key, value, value, START, START)
        for n, value in enumerate(measure_values)
    ]
    initial_rows.append((9, 1, "1999", "Ash", "Male", "50", None, START, START))
    corrections = [
        (n, n, START, False, 1, *group_key, "70.5", None) for n in range(1, 6)
    ]
    corrections.append((9, 9, START, True, *[None] * 6))
    records = RecordTable(
        create_small_table(spark, initial_rows, RECORD_SCHEMA),
        str(tmp_path / "records"),
    )
    means = GroupMeans(records, str(tmp_path / "means"))
    means.refresh()
    expected_before = [
        (2000, "Ash", "Male", 6, np.nan, np.nan),
        (1999, "Ash", "Male", 1, 50.0, None),
    ]
    assert_rows_equal(means.read(), expected_before)
    records.apply(create_small_table(spark, corrections, REVISION_SCHEMA))
    means.refresh()
    assert_rows_equal(means.read(), [(2000, "Ash", "Male", 6, 70.5, 70.5)], tolerance=0)


def test_loaded_model_predictions_match_latest_saved_model(
    spark, odd_data, small_data, tmp_path
):
    Predictor.train(read_records(spark, small_data)).save(str(tmp_path))
    latest_model = Predictor.train(read_records(spark, odd_data))
    latest_model.save(str(tmp_path))
    requests_df = read_requests(spark, odd_data)
    loaded_model = Predictor.load(spark, str(tmp_path))
    assert_rows_equal(
        loaded_model.score(requests_df),
        latest_model.score(requests_df).collect(),
        tolerance=0,
    )


def test_quarantined_requests_preserve_raw_values(spark, odd_data, tmp_path):
    Predictor.train(read_records(spark, odd_data)).save(str(tmp_path / "model"))
    requests_df = read_requests(spark, odd_data)
    store = score_requests(
        requests_df, str(tmp_path / "model"), str(tmp_path / "answers")
    )
    quarantine_df = store.read_latest("quarantine")
    reasons = {row.status for row in quarantine_df.collect()}
    assert reasons == {"bad_year", "bad_death_rate", "unknown_sex", "unknown_race"}
    assert quarantine_df.select(*requests_df.columns).exceptAll(requests_df).isEmpty()


def test_empty_quarantine_is_readable_without_explicit_schema(
    spark, odd_data, tmp_path
):
    model_path, first_output, second_output = (
        str(tmp_path / name) for name in ("model", "first", "second")
    )
    Predictor.train(read_records(spark, odd_data)).save(model_path)
    requests_df = read_requests(spark, odd_data)
    predictions_df = score_requests(requests_df, model_path, first_output).read_latest(
        "predictions"
    )
    score_requests(
        predictions_df.select(*requests_df.columns), model_path, second_output
    )
    quarantine_df = Store(spark, second_output).read_latest("quarantine")
    assert quarantine_df.isEmpty() and quarantine_df.columns == predictions_df.columns
    assert (
        Store(spark, second_output).read_latest("predictions").count()
        == predictions_df.count()
        > 0
    )
