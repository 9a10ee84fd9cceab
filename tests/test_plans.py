"""Tests for the warehouse tables against manually computed expected results."""

import hashlib
from decimal import Decimal

from spendmart.plans import expenses, rides
from tests.support.compare import collect_sorted
from tests.support.rows import day, expense, ride, table


def test_dim_rides_filters_to_positive_distances_before_deduplication(spark):
    raw_df = table(
        spark, "raw_rides", [ride(km_total=km) for km in ("0", "-1", None, "2.50")]
    )
    assert collect_sorted(rides.dim_rides(raw_df), "distance") == [(Decimal("2.50"),)]


def test_ride_ids_ignore_origin_base(spark):
    rows = [
        ride(qru_corrida=7, base_origem=base, destino_efetivo_longitude=lon)
        for base in "AB"
        for lon in (None, "-47.9")
    ]
    expected = {
        hashlib.sha256(key).hexdigest() for key in (b"7UNKNOWN_DESTINATION", b"7-47.90")
    }
    assert [
        row[0]
        for row in collect_sorted(
            rides.dim_rides(table(spark, "raw_rides", rows)), "id"
        )
    ] == sorted(expected)


def test_daily_ride_measures(spark):
    trips = [("10.00", "1", "10:01"), ("10.01", "2", "10:02"), (None, "2", "10:02")]
    raw_df = table(
        spark,
        "raw_rides",
        [
            ride(
                qru_corrida=number,
                valor_corrida=cost,
                km_total=km,
                data_final=f"2022-03-01 {end_time}",
            )
            for number, (cost, km, end_time) in enumerate(trips)
        ],
    )
    total_cost, cost_per_ride, mean_cost, mean_distance = map(
        Decimal, ("20.01", "6.67", "10.00", "1.66")
    )
    expected = (
        day("2022-03-01"),
        1,
        3,
        total_cost,
        cost_per_ride,
        1,
        None,
        mean_cost,
        mean_distance,
    )
    assert collect_sorted(rides.daily_rides(raw_df)) == [expected]
    assert collect_sorted(
        rides.daily_rides(raw_df, "distance"), "average_cost_per_kilometer"
    ) == [(Decimal("6.67"),)]


def test_duplicate_request_id_fans_out_rides_in_totals(spark):
    raw_df = table(
        spark,
        "raw_rides",
        [ride(qru_corrida=n, motivo_corrida=reason) for n, reason in enumerate("abb")],
    )
    assert collect_sorted(
        rides.daily_rides(raw_df),
        "ride_requests_count",
        "rides_count",
        "total_rides_cost",
    ) == [(1, 3, 120)]


def test_unnamed_cost_center_inherits_ancestor_name(spark):
    raw_df = table(
        spark,
        "raw_expenses",
        [expense("A/B/-9", ds_siorg_n04="Top", ds_siorg_n06="None"), expense("-9/-9")],
    )
    assert collect_sorted(expenses.dim_cost_centers(raw_df)) == [("", ""), ("B", "Top")]


def test_expenses_with_duplicate_keys_are_kept_only_at_line_grain(spark):
    raw_df = table(
        spark,
        "raw_expenses",
        [expense("A", va_custo="10"), expense("B", va_custo="20")],
    )
    assert collect_sorted(expenses.build_monthly_expenses(raw_df), "total_expense") == [
        (10,)
    ]
    assert collect_sorted(
        expenses.build_monthly_expenses(raw_df, grain="line"), "total_expense"
    ) == [(10,), (20,)]


def test_cost_center_with_two_hierarchy_paths_rolls_up_under_both(spark):
    raw_df = table(
        spark, "raw_expenses", [expense("A/B"), expense("A/-9/B", va_custo="0")]
    )
    expected = [(2022, 1, "A", "A", "B", "B", 10), (2022, 1, "A", "B", "B", "B", 10)]
    assert collect_sorted(expenses.build_monthly_expenses(raw_df)) == expected
