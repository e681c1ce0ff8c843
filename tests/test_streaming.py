"""Streaming jobs process rows exactly once across restarts and match the batch results."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests.brute_force import to_feature_label_arrays, solve_elastic_net, rmse
from tests.made_up import HEADER, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    run_sql_to_pandas,
)
from vitalpanel.operators.outliers import SigmaRule
from vitalpanel.plans import streams
from vitalpanel.plans.catalog import get_reference_sql
from vitalpanel.regression.features import NUMERIC_FEATURES
from vitalpanel.regression.predictor import Predictor
from vitalpanel.sources import keyed_table
from vitalpanel.sources.csv_files import restore_files, stream_inbox
from vitalpanel.sources.tables import (
    TABLE_SCHEMAS,
    read_csv_lines,
    read_records,
    read_requests,
    read_revisions,
    create_small_table,
    stream_parquet,
)
from vitalpanel.streaming import intake, models, revisions
from vitalpanel.streaming.replay import replay_table


@pytest.fixture(scope="module")
def predictor(spark, odd_data):
    return Predictor.train(read_records(spark, odd_data))


@pytest.fixture(scope="module")
def answer_requests(predictor):
    return partial(models.answer_requests, predictor=predictor)


@pytest.fixture(params=[False, True], ids=["before_commit", "after_commit"])
def run_with_a_stop(request, tmp_path, stop_at_commit):
    """A runner that feeds a job three batches, interrupts the second and returns the result."""

    def run(write_batch, open_stream, make_job):
        def write_batch_and_run(batch_index: int):
            write_batch(batch_index, str(tmp_path / "inbox" / f"wave-{batch_index}"))
            job = make_job(open_stream(str(tmp_path / "inbox")), str(tmp_path / "job"))
            replace(job, state_partitions=2).catch_up()
            return job

        write_batch_and_run(0)
        with stop_at_commit(1, committed=request.param):
            write_batch_and_run(1)
        return write_batch_and_run(2).read()

    return run


def make_stream_source(spark, table_name: str) -> tuple:
    """Return functions to write one batch of a synthetic table and to read it as a stream."""

    def write_batch(batch_index: int, output_dir: str) -> None:
        create_small_table(
            spark,
            generate_edge_case_tables()[table_name][batch_index::3],
            TABLE_SCHEMAS[table_name],
        ).write.parquet(output_dir)

    return write_batch, partial(stream_parquet, spark, schema=TABLE_SCHEMAS[table_name])


def test_file_ingestion_recovers_from_interruption(spark, odd_data, run_with_a_stop):
    def write_batch(batch_index: int, output_dir: str) -> None:
        restore_files(
            read_csv_lines(spark, odd_data).where(f"pmod(file_id, 3) = {batch_index}"),
            output_dir,
        )

    result = run_with_a_stop(
        write_batch, partial(stream_inbox, spark), intake.load_rows
    )
    assert_matches_sql(result, get_reference_sql("stream_csv_load"), odd_data)


def test_refit_recovers_from_interruption(spark, odd_data, run_with_a_stop):
    result = run_with_a_stop(
        *make_stream_source(spark, "mortality_records"), models.refit_per_group
    )
    assert_rows_equal(result, compute_expected_fits_by_sex(odd_data), 1e-7)


def test_stream_applies_revisions_across_snapshots(spark, odd_data, monkeypatch):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_FOLD", 2)
    job = replay_table(
        read_revisions(spark, odd_data), revisions.latest_versions, waves=5
    )
    assert_matches_sql(
        job.read(), get_reference_sql("stream_apply_revisions"), odd_data
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = intake.load_rows(
        stream_inbox(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
    )
    query = job.start("100 milliseconds")
    try:
        assert job.read().isEmpty()
        for file_id in (1, 2):
            upload_dir = tmp_path / f"upload-{file_id}"
            upload_dir.mkdir()
            (upload_dir / "data.csv").write_text(
                f"{HEADER}\n1950,Ash,Male,60,\n1951,Ash,Male,,\n"
            )
            upload_dir.rename(tmp_path / "inbox" / f"file_id={file_id}")
            query.processAllAvailable()
            expected = [
                (n, 1950, "Ash", "Male", 60.0, None) for n in range(1, file_id + 1)
            ]
            assert_rows_equal(job.read(), expected)
    finally:
        query.stop()


def test_invalid_requests_are_quarantined_once(spark, odd_data, answer_requests):
    quarantine_df = replay_table(read_requests(spark, odd_data), answer_requests).read(
        "quarantine"
    )
    rejected_pdf = run_sql_to_pandas("score_with_saved_model", odd_data).query(
        "status != 'scored'"
    )
    expected = zip(rejected_pdf.request_id, rejected_pdf.status, strict=True)
    assert_rows_equal(quarantine_df.select("request_id", "status"), expected)


def test_job_does_not_modify_caller_session_config(spark, odd_data, monkeypatch):
    original_conf = spark.conf.getAll
    for method in ("set", "unset"):
        monkeypatch.setattr(spark.conf, method, None)
    streams.stream_daily_intake(spark, odd_data)
    assert spark.conf.getAll == original_conf
    assert SparkSession.getActiveSession().conf.getAll == original_conf


def test_streaming_refit_matches_batch_fit(spark, data):
    assert_rows_equal(
        streams.stream_linreg_refit(spark, data),
        compute_expected_fits_by_sex(data),
        1e-7,
    )


def compute_expected_fits_by_sex(data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        pdf = connection.sql("""SELECT sex, TRY_CAST(data_year AS FLOAT) AS year_value,
                      TRY_CAST(death_rate AS FLOAT) AS death_rate,
                      TRY_CAST(life_expectancy AS FLOAT) AS label
               FROM mortality_records""").df()
    expected = []
    for sex, group in pdf[np.isfinite(pdf.drop(columns="sex")).all(axis=1)].groupby(
        "sex"
    ):
        x, y = to_feature_label_arrays(group, NUMERIC_FEATURES)
        weights = solve_elastic_net(x, y)
        weights_and_rmse = (
            (*weights, rmse(x, y, weights)) if len(y) >= 30 else [None] * 4
        )
        expected.append((sex, len(y), *weights_and_rmse))
    return expected
