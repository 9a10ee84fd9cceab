import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from spendmart.functions import calendar, geo, hierarchy, keys, numbers, text
from spendmart.session import create_small_df
from tests.support.rows import parse_timestamp


def evaluate(spark, schema: str, rows: list[tuple], expression) -> list:
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def sha256(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


def test_surrogate_key_hashes_formatted_column_values(spark):
    rows = [
        (parse_timestamp("2022-03-01 10:00:00.120"), Decimal("-47.9")),
        (parse_timestamp("2022-03-01 10:00:00"), None),
    ]
    ids = evaluate(
        spark, "a timestamp_ntz, b decimal(16,2)", rows, keys.surrogate_key("a", "b")
    )
    assert ids == [sha256("2022-03-01 10:00:00.12-47.90"), None]


def test_natural_key_separator_prevents_collisions(spark):
    rows = [("1", "23"), ("12", "3")]
    assert evaluate(spark, "a string, b string", rows, keys.natural_key("a", "b")) == [
        "123",
        "123",
    ]
    assert evaluate(
        spark, "a string, b string", rows, keys.natural_key("a", "b", separator="|")
    ) == ["1|23", "12|3"]


def test_row_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        (None, None),
        ("", ""),
        ("ab", ""),
    ]
    fingerprints = evaluate(
        spark, "a string, b string", rows, keys.row_fingerprint(["a", "b"])
    )
    assert len(set(fingerprints)) == 7
    assert fingerprints[0] == fingerprints[-1]


def test_minutes_between_counts_wall_clock_minute_boundaries(spark):
    cases = {
        ("2022-03-01 10:00:59", "2022-03-01 10:01:00"): 1,
        ("2022-03-01 10:00:00", "2022-03-01 10:00:59.999999"): 0,
        ("2022-03-01 10:01:00", "2022-03-01 10:00:59"): -1,
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10"): 1,
        # The end timestamp falls in a DST gap in the session's time zone.
        ("2021-09-04 23:30:59", "2021-09-05 00:30:00"): 60,
        ("0001-01-01 00:00:00", "9999-12-31 23:59:59"): 5_258_964_959,
    }
    rows = [tuple(map(parse_timestamp, interval)) for interval in cases]
    minutes = evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        rows,
        calendar.minutes_between("a", "b"),
    )
    assert minutes == list(cases.values())


def test_weekdays_and_weekends(spark):
    rows = [
        (parse_timestamp("2024-01-06"),),
        (parse_timestamp("2024-01-07"),),
        (parse_timestamp("2024-01-08"),),
        (None,),
    ]
    assert evaluate(spark, "a timestamp_ntz", rows, calendar.day_of_week("a")) == [
        6,
        0,
        1,
        None,
    ]
    assert evaluate(spark, "a timestamp_ntz", rows, calendar.is_weekend("a")) == [
        True,
        True,
        False,
        False,
    ]
    assert evaluate(
        spark, "a timestamp_ntz", rows, calendar.is_weekend("a", (1, 7))
    ) == [False, False, True, False]


def test_in_months_compares_year_and_month_lexicographically(spark):
    rows = [
        (2021, 10),
        (2021, 11),
        (2021, 13),
        (2021, 500),
        (2022, 0),
        (2022, 2),
        (2022, 3),
    ]
    in_range = evaluate(
        spark, "y int, m int", rows, calendar.in_months("y", "m", (2021, 11), (2022, 2))
    )
    assert in_range == [False, True, True, True, True, True, False]


def test_ragged_hierarchies(spark):
    code_cols = list("abcd")
    schema = "a string, b string, c string, d string"
    rows = [
        ("A", "B", "-9", None),
        ("A", "-9", "C", "-9"),
        ("-9", "-9", "-9", "-9"),
        (None, None, None, "D"),
    ]
    assert evaluate(spark, schema, rows, hierarchy.deepest_level_value(code_cols)) == [
        "B",
        "C",
        None,
        "D",
    ]
    assert evaluate(
        spark, schema, rows, F.array(*hierarchy.forward_fill_levels(code_cols))
    ) == [
        ["A", "B", "B", "B"],
        ["A", "A", "C", "C"],
        ["-9", "-9", "-9", "-9"],
        [None, None, None, "D"],
    ]
    assert evaluate(spark, schema, rows, F.array(*hierarchy.parent_codes(code_cols)))[
        1
    ] == [None, "A", "A", "C"]


def test_only_spaces_tabs_and_line_breaks_are_blank(spark):
    rows = [("",), (" \t\r\n",), ("\u00a0",), (" a ",), (None,)]
    assert evaluate(spark, "a string", rows, text.is_blank("a")) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_division_truncates_toward_zero_at_any_magnitude(spark):
    cases = {
        ("20.00", 3): Decimal("6.6666"),
        ("-20.00", 3): Decimal("-6.6666"),
        ("99999999999999999.99", 1): Decimal("99999999999999999.99"),
        ("99999999999.99", 10**11): Decimal("0.9999"),
        ("1.00", 0): None,
    }
    rows = [(Decimal(dividend), divisor) for dividend, divisor in cases]
    quotient = numbers.divide_and_truncate(F.col("a"), F.col("b"), 22, 4)
    assert evaluate(spark, "a decimal(38,2), b bigint", rows, quotient) == list(
        cases.values()
    )


def test_floor_divide_rounds_toward_negative_infinity(spark):
    rows = [(-5,), (-4,), (-1,), (0,), (3,), (4,)]
    assert evaluate(spark, "a bigint", rows, numbers.floor_divide("a", 4)) == [
        -2,
        -1,
        -1,
        0,
        0,
        1,
    ]


def test_great_circle_distances(spark):
    rows = [(0, 0, 0, 1), (0, 180, 0, -180), (90, 0, -90, 0), (91, 0, 0, 0)]
    distance = F.round(
        geo.great_circle_km(geo.position("a", "b"), geo.position("c", "d")), 3
    )
    assert evaluate(spark, "a int, b int, c int, d int", rows, distance) == [
        111.195,
        0,
        20015.087,
        None,
    ]
