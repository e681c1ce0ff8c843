"""Promotion evaluates three models consistently and updates the serving model atomically."""

import numpy as np
import pytest

from tests.brute_force import to_feature_label_arrays, solve_elastic_net, predict, rmse
from tests.made_up import START, generate_edge_case_tables, write_data_dir
from tests.support import assert_rows_equal, connect_duckdb, run_sql_to_pandas
from vitalpanel.jobs.promotion import promote_best_model
from vitalpanel.plans.catalog import get_reference_sql
from vitalpanel.plans.inputs import restore_inbox
from vitalpanel.plans.models import model_promotion_job
from vitalpanel.regression.elastic_net import ElasticNet
from vitalpanel.regression.features import NORMALISED_FEATURES, RAW_FEATURES
from vitalpanel.regression.predictor import Predictor
from vitalpanel.sources.store import Store
from vitalpanel.sources.tables import read_records

FIRST_LINE_ID = -(10**9)


@pytest.fixture(scope="module")
def both_tables(odd_data, tmp_path_factory) -> str:
    """A data directory whose records table is the union of the synthetic records and CSV rows."""
    with connect_duckdb(odd_data) as connection:
        lines = enumerate(connection.sql(get_reference_sql("csv_scan")).fetchall())
    csv_records = [
        (FIRST_LINE_ID - n, None, *line[1:], START, START) for n, line in lines
    ]
    records = generate_edge_case_tables()["mortality_records"] + csv_records
    return write_data_dir(tmp_path_factory.mktemp("both"), mortality_records=records)


def test_scores_match_reference_fits(spark, odd_data, both_tables):
    def fit_and_evaluate(data_dir: str, features: tuple) -> tuple:
        pdf = run_sql_to_pandas("usable_records", data_dir)
        is_train = (pdf.split == "train") | (pdf.record_id <= FIRST_LINE_ID)
        train = to_feature_label_arrays(pdf[is_train], features)
        test = to_feature_label_arrays(pdf[~is_train], features)
        weights = solve_elastic_net(*train)
        return is_train.sum(), rmse(*train, weights), rmse(*test, weights)

    scores = {
        "current": fit_and_evaluate(odd_data, NORMALISED_FEATURES),
        "normalised": fit_and_evaluate(both_tables, NORMALISED_FEATURES),
        "raw": fit_and_evaluate(both_tables, RAW_FEATURES),
    }
    best_rmse = min(metrics[-1] for metrics in scores.values())
    expected = [
        (name, *metrics, metrics[-1] == best_rmse) for name, metrics in scores.items()
    ]
    assert_rows_equal(model_promotion_job(spark, odd_data), expected, 1e-7)


def test_interrupted_promotion_completes_exactly_once(
    spark, odd_data, both_tables, tmp_path, stop_at_commit
):
    records = read_records(spark, odd_data)
    serving_store = Store(spark, str(tmp_path / "model"))
    underfit_predictor = Predictor.train(records, ElasticNet(penalty=50))
    underfit_predictor.save(serving_store.folder)
    args = records, restore_inbox(spark, odd_data), serving_store.folder, str(tmp_path)
    for commit_number in (3, 4):
        with stop_at_commit(commit_number):
            promote_best_model(*args)
        assert serving_store.last_number() == 0
    for _ in range(2):
        [decision] = promote_best_model(*args).read("decision").collect()
        assert (decision.current_version, serving_store.last_number()) == (0, 1)

    winner = Predictor.load(spark, str(tmp_path / decision.winner))
    assert (
        Predictor.load(spark, serving_store.folder).test_rmse
        == winner.test_rmse
        < underfit_predictor.train_rmse
    )
    assert (
        Predictor.load(spark, serving_store.folder, version=0).train_rmse
        == underfit_predictor.train_rmse
    )

    combined_df = read_records(spark, both_tables)
    usable_pdf = run_sql_to_pandas("usable_records", both_tables)
    assert decision.set_aside_count == combined_df.count() - len(usable_pdf)
    raw_predictor = Predictor.load(spark, str(tmp_path / "raw"))
    actual = dict(
        raw_predictor.score(combined_df).select("record_id", "prediction").collect()
    )
    expected = predict(
        to_feature_label_arrays(usable_pdf, RAW_FEATURES)[0],
        raw_predictor.model.weights,
    )
    np.testing.assert_allclose(usable_pdf.record_id.map(actual), expected)
