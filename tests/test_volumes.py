"""How many bytes the jobs shuffle and write. All rows are made up for the tests."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spendmart.jobs import marts
from spendmart.jobs.daily import run_rides_daily
from spendmart.jobs.raw_tables import RAW_RIDES, import_history
from spendmart.operators import joins
from spendmart.operators.merge import Upsert
from spendmart.plans.rides import (
    DIM_RIDES,
    FACT_DAILY_RIDES,
    daily_rides,
    dim_requests,
    dim_rides,
)
from spendmart.session import create_small_df
from spendmart.storage.warehouse import Table
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.plans import measure_io_bytes
from tests.support.rows import archive, ride, table

ROW_COUNT = 20_000


def generate_bulk_rides(spark):
    """Generate rides within a single month, each with a unique ride ID and request."""
    opened_at = F.expr("TIMESTAMP_NTZ '2022-03-01 00:00:00' + id * INTERVAL 1 MINUTE")
    overrides = {
        "qru_corrida": F.col("id"),
        "data_abertura": opened_at,
        "data_inicio": opened_at + F.expr("INTERVAL 30 SECOND"),
    }
    template_df = F.broadcast(table(spark, "raw_rides", [ride()]))
    return (
        spark.range(ROW_COUNT, numPartitions=2)
        .crossJoin(template_df)
        .withColumns(overrides)
        .drop("id")
    )


@pytest.mark.parametrize(("few", "words"), [(True, 1), (False, 1), (False, 2**19)])
def test_key_set_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, few, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [None, 3, *range(0, 200, 3)]
    values = [None, None, 3, *range(-50, 250)]
    key_set = joins.KeySet(create_small_df(spark, zip(keys), "key int"), few)
    df = create_small_df(spark, zip(values), "key bigint")
    assert_same_rows(key_set.keep(df), [(value,) for value in values if value in keys])
    assert_same_rows(
        key_set.drop(df), [(value,) for value in values if value not in keys]
    )


def test_upsert_above_broadcast_limit_shuffles_only_matching_rows(spark, warehouse):
    notes_table = Table(
        "notes", "key bigint, version int, note string, month int", {"month": "month"}
    )
    existing_df = spark.range(ROW_COUNT).selectExpr(
        "id AS key", "1 AS version", "sha2(string(id), 256) AS note", "1 AS month"
    )
    updates_df = existing_df.filter("key < 100").withColumn("version", F.lit(2))
    upsert = Upsert(["key"], ["version"], broadcast_limit=0)
    with warehouse.transaction() as transaction:
        transaction.replace(notes_table, existing_df)
        shuffle_bytes, output_bytes = measure_io_bytes(
            spark, lambda: upsert.apply(transaction, notes_table, updates_df)
        )
    assert collect_sorted(warehouse.read(notes_table).groupBy("version").count()) == [
        (1, ROW_COUNT - 100),
        (2, 100),
    ]
    assert shuffle_bytes < 5 * ROW_COUNT and output_bytes < 50 * ROW_COUNT


def test_history_import_shuffles_only_to_avoid_small_files(spark, warehouse):
    shuffle_bytes, _ = measure_io_bytes(
        spark, lambda: import_history(RAW_RIDES, generate_bulk_rides(spark), warehouse)
    )
    assert shuffle_bytes < ROW_COUNT == RAW_RIDES.read(warehouse).count()
    import_history(RAW_RIDES, generate_bulk_rides(spark).repartition(20), warehouse)
    assert len(warehouse.read(RAW_RIDES.table).inputFiles()) == 1


def test_daily_rides_job_stays_within_per_ride_io_budget(spark, warehouse):
    import_history(RAW_RIDES, generate_bulk_rides(spark), warehouse)
    archives_df = table(
        spark,
        "ride_archives",
        [archive(1, "2023-01-02", [ride(nome_orgao="Other", valor_corrida="7")])],
    )
    shuffle_bytes, output_bytes = measure_io_bytes(
        spark, lambda: run_rides_daily(archives_df, warehouse)
    )
    assert collect_sorted(warehouse.read(FACT_DAILY_RIDES)) == collect_sorted(
        daily_rides(RAW_RIDES.read(warehouse))
    )
    assert shuffle_bytes + output_bytes < 600 * ROW_COUNT


def test_rides_mart_does_not_shuffle_full_rows_or_full_ids(spark, warehouse):
    import_history(RAW_RIDES, generate_bulk_rides(spark), warehouse)
    raw_df = RAW_RIDES.read(warehouse)
    shuffle_bytes, _ = measure_io_bytes(
        spark, lambda: marts.rebuild_mart(marts.define_rides_mart(), raw_df, warehouse)
    )
    assert collect_sorted(warehouse.read(FACT_DAILY_RIDES)) == collect_sorted(
        daily_rides(raw_df)
    )
    assert shuffle_bytes < 200 * ROW_COUNT


@pytest.mark.parametrize("words", [1, 2**19])
@pytest.mark.parametrize("build", [dim_requests, dim_rides])
def test_duplicate_prefilter_does_not_change_dimension(
    spark, monkeypatch, build, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    unique_rides = [
        ride(qru_corrida=ride_id, nome_orgao=f"Agency {ride_id}")
        for ride_id in range(100, 200)
    ]
    duplicate_key_rides = [
        ride(qru_corrida=ride_id, valor_corrida=cost)
        for ride_id in (7, None)
        for cost in ("9", "8", None)
    ]
    undated_rides = [
        ride(data_abertura=None, nome_orgao=name)
        for name in ("Agency", "AGENCY", None, None)
    ]
    raw_df = table(
        spark,
        "raw_rides",
        [*unique_rides, *duplicate_key_rides, *undated_rides, *unique_rides[:30]],
    )
    assert_same_rows(build(raw_df, sifted=True), map(tuple, build(raw_df).collect()))


def test_fact_counts_requests_with_colliding_id_prefixes_separately(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(marts, "ID_PREFIX_DIGITS", 2)
    raw_df = table(
        spark,
        "raw_rides",
        [
            ride(qru_corrida=ride_id, nome_orgao=f"Agency {ride_id}")
            for ride_id in range(300)
        ],
    )
    marts.rebuild_mart(marts.define_rides_mart(), raw_df, warehouse)
    assert collect_sorted(warehouse.read(FACT_DAILY_RIDES), "ride_requests_count") == [
        (300,)
    ]
    assert collect_sorted(warehouse.read(FACT_DAILY_RIDES)) == collect_sorted(
        daily_rides(raw_df)
    )
