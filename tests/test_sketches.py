"""Validate sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

from pyspark.sql import functions as F

from spendmart.reports import queries, sketches
from tests.support.compare import collect_sorted, run_sql
from tests.support.rows import expense, table


def assert_close_counts(estimated: int, exact: int) -> None:
    assert abs(estimated - exact) <= (max(2, exact / 10) if exact else 0)


def test_distinct_counts_are_within_ten_percent(spark, data_dir):
    sql = """
        SELECT base_origem, date_trunc('month', data_abertura)::DATE AS month, count(*),
            count(DISTINCT (data_abertura, nome_orgao)) FILTER (nome_orgao IS NOT NULL),
            count(DISTINCT nullif(destino_efetivo_endereco, ''))
        FROM raw_rides WHERE data_abertura IS NOT NULL GROUP BY base_origem, ROLLUP (month) ORDER BY ALL
    """
    estimates = collect_sorted(queries.approx_distinct_requests(spark, data_dir))
    for estimated, exact in zip(
        estimates, run_sql(sql, data_dir).fetchall(), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert_close_counts(estimated[3], exact[3])
        assert_close_counts(estimated[4], exact[4])


def test_sketches_are_bounded_in_size_and_mergeable(spark):
    raw_df = spark.range(300_000).selectExpr(
        "'NORTH' AS base_origem",
        "TIMESTAMP_NTZ '2022-01-01' + id * INTERVAL 20 SECONDS AS data_abertura",
        "'Agency' AS nome_orgao",
        "string(id % 70000) AS destino_efetivo_endereco",
    )
    monthly_df = sketches.demand_sketches(raw_df)
    assert (
        monthly_df.agg(F.max(F.length("requests"))).first()[0]
        < 2**sketches.HLL_BITS + 100
    )
    overall = sketches.estimate_distinct_demand(monthly_df, "base_origem").first()
    assert_close_counts(overall.requests, 300_000)
    assert_close_counts(overall.destinations, 70_000)


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT id_elemento_despesa_nade, an_referencia, list(va_custo ORDER BY va_custo)
        FROM raw_expenses WHERE va_custo > 0 GROUP BY ALL ORDER BY 1, 2
    """
    estimates = collect_sorted(queries.approx_expense_quantiles(spark, data_dir))
    for estimated, (*group_key, amounts) in zip(
        estimates, run_sql(sql, data_dir).fetchall(), strict=True
    ):
        assert (*estimated[:3], estimated[-1]) == (
            *group_key,
            len(amounts),
            amounts[-1],
        )
        rank_tolerance = 0.002 * len(amounts) + 1
        for quantile, amount in zip((0.5, 0.9, 0.99), estimated[3:6]):
            assert amount in amounts
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_quantiles_preserve_sixteen_digit_precision(spark):
    raw_df = table(spark, "raw_expenses", [expense(va_custo="99999999999999.99")])
    assert collect_sorted(sketches.estimate_amount_quantiles(raw_df), "p50") == [
        (Decimal("99999999999999.99"),)
    ]


def assert_heavy_hitters(
    estimates: list[tuple], exact_counts: dict[tuple, int]
) -> None:
    total = sum(exact_counts.values())
    assert {row[:2] for row in estimates} >= {
        key for key, count in exact_counts.items() if count >= total * 0.002
    }
    for base, address, estimated, total_rides in estimates:
        assert exact_counts[base, address] >= total * 0.001
        assert abs(estimated - exact_counts[base, address]) <= total * 0.001
        assert total_rides == total


def test_frequent_destinations(spark, data_dir):
    sql = """
        SELECT base_origem, trim(upper(destino_efetivo_endereco), ' ') AS address, count(*)
        FROM raw_rides WHERE km_total > 0 AND address <> '' GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2] for row in run_sql(sql, data_dir).fetchall()}
    assert_heavy_hitters(
        collect_sorted(queries.approx_frequent_destinations(spark, data_dir)),
        exact_counts,
    )


def test_frequent_destinations_when_cardinality_exceeds_sketch_capacity(spark):
    raw_df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "'NORTH' AS base_origem",
        "1 AS km_total",
        "string(if(id % 4 = 0, -floor(sqrt(id / 4)), id)) AS destino_efetivo_endereco",
    )
    exact_counts = {
        row[:2]: row[2]
        for row in raw_df.groupBy("base_origem", "destino_efetivo_endereco")
        .count()
        .collect()
    }
    estimates = collect_sorted(sketches.estimate_frequent_destinations(raw_df))
    assert estimates
    assert_heavy_hitters(estimates, exact_counts)
