"""Approximate aggregations that use bounded-size sketches to avoid shuffling every distinct value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.calendar import month_start
from spendmart.functions.text import normalize_text
from spendmart.plans.expenses import charges
from spendmart.plans.rides import driven
from spendmart.schemas import AMOUNT
from spendmart.storage.scratch import checkpoint
from spendmart.storage.warehouse import Table

# 2**14 registers take a byte each and give a standard error below 1 percent.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Spark's quantile summary stores doubles. This offset centres amounts in cents on zero so all are represented exactly.
CENTS_OFFSET = 5 * 10**15

# Counters per task. Keeps the error of each count below 0.05 percent of the total row count.
TRACKED_DESTINATIONS = 12_000

DEMAND_SKETCHES = Table(
    "ride_demand_sketches",
    "base_origem string, month date, row_count bigint, requests binary, destinations binary",
)


def demand_sketches(raw_rides: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of requests and destinations per base and request month."""
    request_hash = F.when(
        F.col("nome_orgao").isNotNull(), F.xxhash64("data_abertura", "nome_orgao")
    )
    destination = F.nullif(F.col("destino_efetivo_endereco"), F.lit(""))
    dated_rides = raw_rides.dropna(subset="data_abertura")
    return dated_rides.groupBy(
        "base_origem", month_start("data_abertura").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(request_hash, HLL_BITS).alias("requests"),
        F.hll_sketch_agg(destination, HLL_BITS).alias("destinations"),
    )


def estimate_distinct_demand(sketches: DataFrame, *group_keys: str) -> DataFrame:
    """Estimate distinct requests and destinations per group by merging `demand_sketches`, without rescanning rides."""
    return sketches.groupBy(*group_keys).agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("requests", "destinations")
        ),
    )


def estimate_amount_quantiles(raw_expenses: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of charges per expense element and year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    shifted_cents = (F.col("va_custo") * 100).cast("bigint") - CENTS_OFFSET
    estimates = F.percentile_approx(
        shifted_cents, list(quantiles.values()), QUANTILE_ACCURACY
    ).cast("array<decimal(18,0)>")
    groups = charges(raw_expenses).groupBy(
        F.col("id_elemento_despesa_nade").alias("element"),
        F.col("an_referencia").alias("reference_year"),
    )
    return groups.agg(
        F.count("*").alias("line_count"),
        *(
            ((estimates[i] + CENTS_OFFSET) / 100).cast(AMOUNT).alias(name)
            for i, name in enumerate(quantiles)
        ),
        F.max("va_custo").alias("max_amount"),
    )


def estimate_frequent_destinations(
    raw_rides: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the destinations whose estimated share of all rides is at least `min_share`.

    Builds a frequent-items sketch per partition, then sums the counts by destination. The combined error is below
    0.05 percent, so by default all destinations above 0.2 percent are reported and none below 0.1 percent.
    """
    dropoffs = driven(raw_rides).select(
        "base_origem", normalize_text("destino_efetivo_endereco").alias("address")
    )
    destinations = dropoffs.filter("address <> ''").select(
        F.spark_partition_id().alias("task"),
        F.to_json(F.array("base_origem", "address")).alias("destination"),
    )
    counters = F.expr(
        f"approx_top_k(destination, {TRACKED_DESTINATIONS}, {TRACKED_DESTINATIONS})"
    )
    sketches = checkpoint(
        destinations.groupBy("task").agg(
            F.count("*").alias("rides"), counters.alias("counters")
        )
    )
    total_rides = sketches.agg(F.sum("rides")).first()[0] or 0

    estimates = (
        sketches.select(F.inline("counters"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_rides"))
    )
    destination = F.from_json("item", "array<string>")
    return estimates.filter(F.col("estimated_rides") >= total_rides * min_share).select(
        destination[0].alias("base_origem"),
        destination[1].alias("address"),
        "estimated_rides",
        F.lit(total_rides).cast("bigint").alias("total_rides"),
    )
