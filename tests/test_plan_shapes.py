"""Tests for physical plan properties that results and timings on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F

from spendmart.catalog import discover_queries
from spendmart.jobs.raw_tables import RAW_EXPENSES, import_history, read_expense_months
from spendmart.operators import gates, joins
from spendmart.operators.joins import lookup
from spendmart.operators.merge import Upsert
from tests.support.compare import collect_sorted
from tests.support.plans import plan_text, shuffled_columns
from tests.support.rows import expense, table

QUERIES = discover_queries()
MODEL_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "spendmart.plans.queries"
]

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", MODEL_QUERY_NAMES)
def test_warehouse_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, plan_of, name
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(QUERIES[name](spark, sample_dir)),
    )


def test_dim_dates_scans_five_columns_once(spark, sample_dir, plan_of):
    [schema] = re.findall(
        r"ReadSchema: (.*)", plan_of(QUERIES["dim_dates"](spark, sample_dir))
    )
    assert schema.count(":") == 5


def test_dim_rides_pushes_down_filter_and_partially_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["dim_rides"](spark, sample_dir), "simple")
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial.*PushedFilters: .*GreaterThan\(km_total",
        plan,
        re.DOTALL,
    )


def test_unique_key_check_does_not_recompute_merged_tables(
    spark, sample_dir, monkeypatch
):
    plans = []

    def capture_plan(name, dimension_df):
        plans.append(plan_text(dimension_df))
        return gates.UniqueKeyCheck(name, "id", 0, 0, 0, True)

    monkeypatch.setattr(gates, "check_unique_key", capture_plan)
    QUERIES["check_unique_key"](spark, sample_dir)
    assert len(plans) == 12 and not any("Join" in plan for plan in plans)


def test_month_range_read_prunes_other_partitions(spark, warehouse):
    import_history(
        RAW_EXPENSES,
        table(spark, "raw_expenses", [expense(), expense(me_referencia=3)]),
        warehouse,
    )
    [file] = read_expense_months(warehouse, (2021, 11), (2022, 2)).inputFiles()
    assert "/year=2022/month=1/" in file


def test_out_of_range_months_share_null_partition_and_remain_readable(spark, warehouse):
    lines = [
        expense(an_referencia=-number, me_referencia=100 + number)
        for number in range(30)
    ]
    import_history(RAW_EXPENSES, table(spark, "raw_expenses", lines), warehouse)
    assert warehouse.snapshot().partitions(RAW_EXPENSES.table) == {(None, None)}
    assert read_expense_months(warehouse, (-3, 1), (-1, 1)).count() == 2


@pytest.mark.parametrize(
    ("listed", "broadcast", "shuffles"), [(10, 10, False), (1, 10, False), (1, 1, True)]
)
def test_id_set_filter_shuffles_only_above_broadcast_threshold(
    spark, monkeypatch, listed, broadcast, shuffles
):
    monkeypatch.setattr(joins, "LISTED_IDS", listed)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast)
    df = spark.range(-2, 3).withColumn("content", F.col("id") * 2)
    id_set = joins.IdSet(spark.range(-3, 0))
    assert (
        collect_sorted(id_set.keep(df), "id"),
        collect_sorted(id_set.drop(df), "id"),
    ) == ([(-2,), (-1,)], [(0,), (1,), (2,)])
    assert bool(shuffled_columns(plan_text(id_set.keep(df)))) == shuffles


@pytest.mark.parametrize("operator", ["lookup", "merge"])
def test_skewed_join_key_is_split_across_tasks(spark, settings, plan_of, operator):
    settings(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "1 AS version", "sha1(string(id)) AS payload"
    )
    if operator == "lookup":
        result_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    else:
        result_df = Upsert(["key"], ["version"], broadcast_limit=0).merge(
            skewed_df, skewed_df.withColumn("version", F.lit(2))
        )
    assert len(result_df.collect()) == 30_000
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize("name", ["load_ride_csv", "flatten_expense_pages"])
def test_validation_codegen_stays_below_jit_limit(
    spark, sample_dir, settings, plan_of, name
):
    settings({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(QUERIES[name](spark, sample_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
