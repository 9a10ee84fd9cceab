"""Per-agency reports on ride requests, approvals, spending and attestation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.calendar import minutes_between, month_start
from spendmart.functions.keys import key_to_binary
from spendmart.functions.numbers import safe_divide, total, sum_amount_or_zero
from spendmart.functions.text import normalize_text
from spendmart.operators.joins import lookup
from spendmart.operators.ranking import exact_percentiles
from spendmart.operators.sequences import running_total
from spendmart.plans.rides import distinct_rides, filter_requests_with_id
from spendmart.schemas import TOTAL
from spendmart.storage.scratch import checkpoint


def monthly_spend(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ride count, cost, distance, actual cost per kilometre, cost share and cost rank per agency and month."""
    # The agency is part of the request id, so this has one row per id.
    agencies = _prepare_requests(requests).select("request_id", "agency").distinct()
    started_rides = rides.dropna(subset="started_at").withColumn(
        "request_id", key_to_binary("request_id")
    )
    rides_with_agency = lookup(started_rides, agencies.hint("merge"), ["request_id"])
    priced_distance = F.sum(F.when(F.col("cost").isNotNull(), F.col("distance")))
    spend = rides_with_agency.groupBy(
        "agency", month_start("started_at").alias("month")
    ).agg(
        F.count("*").alias("rides"),
        sum_amount_or_zero("cost").alias("total_cost"),
        total("distance").alias("total_distance"),
        safe_divide(F.sum("cost"), priced_distance).alias("cost_per_km"),
    )
    return _with_share_and_rank(checkpoint(spend))


def _with_share_and_rank(spend: DataFrame) -> DataFrame:
    """Add each agency's monthly cost share and rank.

    Ranks come from a distributed running count, so no single task holds all agencies for a month.
    """
    tie_counts = spend.groupBy("month", "total_cost").agg(F.count("*").alias("tied"))
    running_counts = running_total(
        tie_counts, ["month"], [F.desc("total_cost")], "tied", "reached"
    )
    month_costs = spend.groupBy("month").agg(F.sum("total_cost").alias("month_cost"))
    return lookup(
        lookup(spend, running_counts, ["month", "total_cost"]), month_costs, ["month"]
    ).select(
        *spend.columns,
        safe_divide("total_cost", "month_cost").alias("cost_share"),
        (F.col("reached") - F.col("tied") + 1).cast("int").alias("cost_rank"),
    )


def request_fulfilment(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Count approved, fulfilled and multi-ride requests per agency and reason."""
    reason = F.nullif(F.trim("reason"), F.lit(""))
    approvals = _prepare_requests(requests).groupBy(
        "request_id", "agency", reason.alias("reason")
    )
    approvals = approvals.agg(F.max("approved_at").isNotNull().alias("was_approved"))
    ride_counts = rides.groupBy(key_to_binary("request_id").alias("request_id")).agg(
        F.count("*").alias("rides")
    )
    is_fulfilled = F.col("rides").isNotNull()
    funnel = lookup(approvals, ride_counts.hint("merge"), ["request_id"]).groupBy(
        "agency", "reason"
    )
    return funnel.agg(
        F.count("*").alias("requests"),
        F.count_if("was_approved").alias("approved"),
        F.count_if(is_fulfilled).alias("fulfilled"),
        F.count_if(F.col("rides") > 1).alias("multi_ride"),
        F.count_if(is_fulfilled & ~F.col("was_approved")).alias("ridden_unapproved"),
        (F.count_if(is_fulfilled) / F.count("*")).alias("fulfilment_rate"),
    )


def approval_waits(raw_rides: DataFrame) -> DataFrame:
    """Compute exact percentiles of the approval wait, in minutes, per agency and month."""
    requests = (
        raw_rides.select("nome_orgao", "data_abertura", "data_despacho")
        .dropna()
        .distinct()
    )
    waits = requests.filter("data_despacho >= data_abertura").select(
        normalize_text("nome_orgao").alias("agency"),
        month_start("data_abertura").alias("month"),
        minutes_between("data_abertura", "data_despacho").alias("wait"),
    )
    percentiles = {
        "p50_minutes": 50,
        "p90_minutes": 90,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    return exact_percentiles(
        waits, ["agency", "month"], "wait", percentiles
    ).withColumnRenamed("observations", "requests")


def attestation_backlog(raw_rides: DataFrame) -> DataFrame:
    """Compute finished rides, attested rides and the month-end backlog per agency and month, filling missing months."""
    finished_month = month_start("data_final")
    attested_month = month_start("ateste_setorial_data")
    rides = distinct_rides(
        raw_rides.dropna(subset="data_final"),
        normalize_text("nome_orgao").alias("agency"),
        finished_month.alias("opens"),
        F.when(
            attested_month.isNotNull(), F.greatest(finished_month, attested_month)
        ).alias("closes"),
        "valor_corrida",
    )
    events = rides.selectExpr(
        "agency",
        "stack(2, opens, 1, 0, valor_corrida, closes, 0, 1, -valor_corrida) AS (month, opened, closed, cost)",
    ).dropna(subset="month")
    monthly_changes = events.groupBy("agency", "month").agg(
        F.sum("opened").alias("opened"),
        F.sum("closed").alias("closed"),
        sum_amount_or_zero("cost").alias("cost"),
    )

    agency_window = Window.partitionBy("agency").orderBy("month")
    balances = monthly_changes.withColumns(
        {
            "open_rides": F.sum(F.col("opened") - F.col("closed")).over(agency_window),
            "open_cost": F.sum("cost").over(agency_window).cast(TOTAL),
            "lasts": F.coalesce(
                F.months_between(F.lead("month").over(agency_window), "month").cast(
                    "int"
                ),
                F.lit(1),
            ),
        }
    )
    # Forward-fill each balance through the months with no activity before the next event.
    return balances.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
    ).selectExpr(
        "agency",
        "add_months(month, later) AS month",
        "if(later = 0, opened, 0) AS opened",
        "if(later = 0, closed, 0) AS closed",
        "open_rides",
        "open_cost",
    )


def _prepare_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-null id, adding a binary `request_id` and a trimmed `agency` column."""
    return filter_requests_with_id(requests).withColumns(
        {"request_id": key_to_binary("id"), "agency": F.trim("requested_by")}
    )
