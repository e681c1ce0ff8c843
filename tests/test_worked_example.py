"""End-to-end test of the analysis job on a synthetic file small enough to verify by hand."""

from decimal import Decimal

import pytest

from tests.made_up import HEADER
from tests.support import assert_rows_equal
from vitalpanel.jobs.analysis import run_analysis

LINES = """
2000,A,Female,80.0,700.0
2000,A,Male,75.0,900.0
2000,B,Female,76.0,880.0
2000,B,Male,70.0,1000.0
2001,A,Female,80.5,690.0
2001,A,Male,75.5,890.0
2001,B,Female,76.5,
2001,"B, other",Male,71.0,990.0
999,B,Male,30.0,1100.0
2002,A,Female,81.0,50.0
2002,A,Male,,870.0
2002,B,Male,n/a,980.0
"""
# Maps each report table to the columns to check and their expected rows.
EXPECTED = {
    "counts": ("rows_read rows_kept", [(12, 10)]),
    "describe": (
        "value_count mean_value stddev_value min_value max_value",
        [(10, 71.55, 15.061817, 30.0, 81.0), (9, 800.0, 311.287648, 50.0, 1100.0)],
    ),
    "year": (
        "data_year mean_life_expectancy mean_death_rate",
        [
            (999, 30.0, 1100.0),
            (2000, 75.25, 870.0),
            (2001, 75.875, 856.6667),
            (2002, 81.0, 50.0),
        ],
    ),
    "year_extremes": ("min_mean_death_rate max_mean_life_expectancy", [(50.0, 81.0)]),
    "race": (
        "race mean_life_expectancy stddev_life_expectancy",
        [
            ("A", Decimal("78.4"), Decimal("2.9")),
            ("B", Decimal("63.1"), Decimal("22.3")),
            ("B, other", Decimal("71.0"), None),
        ],
    ),
    "sex": (
        "sex mean_life_expectancy stddev_life_expectancy",
        [
            ("Female", Decimal("78.8"), Decimal("2.4")),
            ("Male", Decimal("64.3"), Decimal("19.3")),
        ],
    ),
    "outlier_rows": (
        "data_year race sex low_life_expectancy low_death_rate",
        [(999, "B", "Male", True, False), (2002, "A", "Female", False, True)],
    ),
    "pie_charts": (
        "label percent slice_no",
        [("A", 50.0, 1), ("B", 50.0, 2), ("Female", 50.0, 1), ("Male", 50.0, 2)],
    ),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("example")
    (tmp_dir / "figures.csv").write_text(HEADER + LINES)
    return run_analysis(spark, str(tmp_dir / "figures.csv"), str(tmp_dir / "report"))


@pytest.mark.parametrize("table", EXPECTED)
def test_report_table_matches_expected_rows(report, table):
    columns, expected_rows = EXPECTED[table]
    assert_rows_equal(
        report.read_latest(table).select(*columns.split()),
        expected_rows,
        tolerance=1e-6,
    )
