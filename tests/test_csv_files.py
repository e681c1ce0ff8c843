"""Test CSV parsing and type casting on synthetic input."""

from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.made_up import HEADER
from tests.support import assert_matches_sql, assert_rows_equal
from vitalpanel.columns import SOURCE_COLUMNS
from vitalpanel.operators import cleaning
from vitalpanel.plans.catalog import get_reference_sql
from vitalpanel.sources.csv_files import (
    list_deliveries,
    read_csv,
    read_inbox,
    restore_files,
)
from vitalpanel.sources.tables import (
    CSV_LINE_SCHEMA,
    TEXT_SCHEMA,
    read_csv_lines,
    read_records,
    create_small_table,
)

LINES = {
    "2000,A,Female,80.0,700.0": ("2000", "A", "Female", "80.0", "700.0"),
    '2001,"B, other","x\\"y", 71 ,""': ("2001", "B, other", 'x"y', " 71 ", None),
    "2002,A": ("2002", "A", None, None, None),
    "2003,A,Male,1,2,3,4": ("2003", "A", "Male", "1", "2"),
    ",,,,": (None,) * 5,
    "y," * 100_000: ("y",) * 5,
    "#1,null,NULL,NaN,\\N": ("#1", "null", "NULL", "NaN", "\\N"),
    "x" * 2_000_000: ("x" * 2_000_000, None, None, None, None),
    HEADER: tuple(HEADER.split(",")),
}


def test_ragged_lines_are_tolerated(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\r\n".join(["", HEADER, "   ", *LINES]))
    df = read_csv(spark, str(tmp_path))
    assert df.columns == list(SOURCE_COLUMNS)
    assert_rows_equal(df, LINES.values())


def test_malformed_quote_does_not_affect_other_lines(spark, tmp_path):
    lines = [HEADER, '1,"open,Male,1,2', '2,"a""b",Male,1,2', "3,A,Male,1,2"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert_rows_equal(
        read_csv(spark, str(tmp_path)).select("data_year"), ["1", "2", "3"]
    )


def test_resolves_columns_by_header(spark, tmp_path):
    header = ";".join(["Note", *reversed(HEADER.split(","))])
    (tmp_path / "a.csv").write_text(f"{header}\nfinal;700.0;80.0;Female;A;2000\n")
    df = read_csv(spark, str(tmp_path), by_header=True, sep=";")
    assert_rows_equal(df, [("2000", "A", "Female", "80.0", "700.0")])


def test_resolves_headers_per_file(spark, tmp_path):
    year, race, sex, life_expectancy, death_rate = HEADER.split(",")
    (tmp_path / "a.csv").write_text(f"\n{HEADER}\n2000,A,Male,70,900\n")
    (tmp_path / "b.csv").write_text(
        f'{year},"{sex}",{race},"Note, long",{death_rate},{life_expectancy}\n'
        + "2001,Female,B,x,800,75\n" * 500
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = read_csv(spark, str(tmp_path), by_header=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected_a = ("2000", "A", "Male", "70", "900")
    expected_b = ("2001", "B", "Female", "75", "800")
    assert_rows_equal(rows, [expected_a] + [expected_b] * 500)


def test_missing_column_error_includes_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n2000,A,Male,70,900\n")
    (tmp_path / "b.csv").write_text(
        f"{HEADER.replace('Sex', 'Gender')}\n2000,A,Male,70,900\n"
    )
    with pytest.raises(ValueError, match="b.csv lacks"):
        read_csv(spark, str(tmp_path), by_header=True)


def test_small_file_is_restored_exactly(spark, tmp_path):
    raw_lines = ["", HEADER, *LINES, "  ", "1950,N\u00e9v,Male,1,2"]
    rows = [(7, line_no, text) for line_no, text in enumerate(raw_lines, 1)]
    restore_files(
        create_small_table(spark, rows[::-1], CSV_LINE_SCHEMA), str(tmp_path / "inbox")
    )
    [part_file] = tmp_path.glob("inbox/file_id=7/*/part-*")
    assert part_file.read_text(encoding="utf-8") == "".join(
        f"{text}\n" for text in raw_lines
    )


@pytest.mark.parametrize("line_no", ["line_no", "line_no * line_no * 1000000007"])
def test_splitting_into_part_files_preserves_rows(spark, odd_data, tmp_path, line_no):
    inbox = tmp_path / "inbox"
    lines_df = read_csv_lines(spark, odd_data).withColumn("line_no", F.expr(line_no))
    restore_files(lines_df, str(inbox), shortest_piece=320)
    assert [len(list(inbox.glob(f"file_id={n}/*/part-*"))) for n in (0, 1, 2)] == [
        1,
        2,
        1,
    ]
    assert_matches_sql(
        read_inbox(spark, str(inbox)), get_reference_sql("csv_scan"), odd_data
    )


def test_leading_blank_lines_are_not_copied_as_header(spark, tmp_path):
    raw_lines = ["", "\t", "  ", HEADER, "1", " 2", "3", "4"]
    rows = [(7, line_no, text) for line_no, text in enumerate(raw_lines, 1)]
    restore_files(
        create_small_table(spark, rows, CSV_LINE_SCHEMA), str(tmp_path / "inbox"), 2
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path)).select("data_year"), zip(raw_lines[4:])
    )


def test_unexpected_inbox_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "stray.csv").write_text(HEADER)
    with pytest.raises(SparkRuntimeException, match="stray.csv"):
        list_deliveries(spark, str(tmp_path)).collect()


def test_parses_numbers_and_casts_invalid_strings_to_null(spark):
    valid_cases = {
        " 7.5\t": (7, 7.5),
        "+1950.5": (1950, 1950.5),
        "-.5": (0, -0.5),
        "7.E1": (70, 70.0),
        "2147483648": (None, 2147483648.0),
        "1e39": (None, inf),
        "-Infinity": (None, -inf),
        "NaN": (None, nan),
        "Infinity ": (None, inf),
    }
    invalid_strings = [
        "",
        " ",
        "n/a",
        "70,1",
        "1,234.5",
        "1_000",
        "1950*",
        "\uff17\uff10",
        "\xa070",
        ".",
    ]
    expected = [(text, *parsed) for text, parsed in valid_cases.items()]
    raw_rows = [
        (text, text, None, text, None)
        for text in [*valid_cases, *invalid_strings, None]
    ]
    df = create_small_table(spark, raw_rows, TEXT_SCHEMA)
    assert_rows_equal(
        cleaning.clean(df).select("race", "data_year", "life_expectancy"), expected
    )
    expected_dropped = [
        (None, "missing"),
        *((text, "unreadable") for text in invalid_strings),
    ]
    assert_rows_equal(
        cleaning.get_dropped_rows(df).select("life_expectancy", "reason"),
        expected_dropped,
    )
    assert_rows_equal(
        cleaning.row_counts(cleaning.parse(df)), [(len(raw_rows), len(valid_cases))]
    )


def test_cleaning_is_idempotent(spark, odd_data):
    cleaned_df = cleaning.clean(read_records(spark, odd_data))
    assert_rows_equal(cleaning.clean(cleaned_df), cleaned_df.collect(), tolerance=0)


def test_cast_measures_supports_double_precision(spark):
    df = create_small_table(spark, [("70.1",)], "value string")
    assert cleaning.cast_measures(df, ["value"], "double").first().value == 70.1
    assert cleaning.cast_measures(df, ["value"]).first().value != 70.1
