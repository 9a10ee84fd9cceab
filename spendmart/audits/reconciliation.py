"""Reconcile totals between raw tables and marts, and between daily versions of a raw table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.calendar import month_start
from spendmart.functions.numbers import sum_or_zero, sum_amount_or_zero
from spendmart.operators.joins import lookup, union_by_name
from spendmart.plans.expenses import LEAF_COLUMN, MONTH_COLUMNS, month_columns
from spendmart.schemas import EXPENSES, TOTAL


def reconcile_rides(raw_rides: DataFrame, rides: DataFrame) -> DataFrame:
    """Break down raw row counts and costs by start month and outcome: no distance, merged by ride ID, or kept."""
    raw_rows = raw_rides.selectExpr(
        "data_inicio AS started_at",
        "valor_corrida AS cost",
        "if(km_total > 0, 'driven', 'no_distance') AS fate",
    )
    dimension_rows = rides.selectExpr("started_at", "cost", "'kept' AS fate")
    statuses = ("driven", "no_distance", "kept")
    by_month = union_by_name([raw_rows, dimension_rows]).groupBy(
        month_start("started_at").alias("month")
    )
    return by_month.agg(
        *(
            F.count_if(F.col("fate") == status).alias(f"{status}_rows")
            for status in statuses
        ),
        *(
            sum_amount_or_zero(F.when(F.col("fate") == status, F.col("cost"))).alias(
                f"{status}_cost"
            )
            for status in statuses
        ),
    ).selectExpr(
        "month",
        "driven_rows + no_distance_rows AS raw_rows",
        "no_distance_rows",
        "driven_rows - kept_rows AS merged_rows",
        "kept_rows",
        f"CAST(driven_cost + no_distance_cost AS {TOTAL}) AS raw_cost",
        "no_distance_cost",
        f"CAST(driven_cost - kept_cost AS {TOTAL}) AS merged_cost",
        "kept_cost",
    )


def reconcile_expenses(
    raw_expenses: DataFrame, expenses: DataFrame, paths: DataFrame
) -> DataFrame:
    """Reconcile monthly raw, dimension and fact totals, accounting for reversals, dropped lines and double counting."""
    path_counts = (
        paths.dropna(subset=LEAF_COLUMN)
        .groupBy(F.col(LEAF_COLUMN).alias("cost_center"))
        .count()
    )
    mart_amounts = lookup(expenses, path_counts, ["cost_center"]).select(
        *MONTH_COLUMNS,
        "expense_value",
        (F.col("expense_value") * F.coalesce("count", F.lit(1))).alias("in_fact"),
    )
    cost = F.col("va_custo")
    by_month = union_by_name(
        [raw_expenses.select(*month_columns(), cost), mart_amounts]
    ).groupBy(*MONTH_COLUMNS)
    return by_month.agg(
        sum_amount_or_zero(cost).alias("raw_total"),
        sum_amount_or_zero(F.when(cost < 0, cost)).alias("reversal_total"),
        sum_amount_or_zero("expense_value").alias("dimension_total"),
        sum_amount_or_zero("in_fact").alias("fact_total"),
    ).selectExpr(
        *MONTH_COLUMNS,
        "raw_total",
        "reversal_total",
        f"CAST(raw_total - reversal_total - dimension_total AS {TOTAL}) AS dropped_total",
        "dimension_total",
        f"CAST(fact_total - dimension_total AS {TOTAL}) AS double_counted_total",
        "fact_total",
    )


def compute_restatements(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count lines added and removed per delivery and month, with the monthly total before and after.

    Deliveries do not need to be replayed: for each load key, a delivery replaces exactly the lines from the previous
    delivery (or `history`).
    """
    load_key = EXPENSES.load_key
    key_totals = union_by_name([history, deliveries]).groupBy(*load_key, "delivered_on")
    key_totals = key_totals.agg(
        F.count("*").alias("added"), sum_amount_or_zero("va_custo").alias("amount")
    )
    key_window = Window.partitionBy(*load_key).orderBy("delivered_on")
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in load_key))
    changes = key_totals.select(
        "delivered_on",
        *month_columns(),
        "added",
        F.when(has_key, F.lag("added").over(key_window)).alias("removed"),
        (
            F.col("amount")
            - F.coalesce(F.when(has_key, F.lag("amount").over(key_window)), F.lit(0))
        ).alias("change"),
    )
    daily_changes = changes.groupBy("delivered_on", *MONTH_COLUMNS).agg(
        F.sum("added").alias("rows_added"),
        sum_or_zero("removed").alias("rows_removed"),
        sum_amount_or_zero("change").alias("change"),
    )
    total_after = F.sum("change").over(
        Window.partitionBy(*MONTH_COLUMNS).orderBy("delivered_on")
    )
    totals = daily_changes.withColumns(
        {
            "total_before": (total_after - F.col("change")).cast(TOTAL),
            "total_after": total_after.cast(TOTAL),
        }
    )
    return totals.dropna(subset="delivered_on").drop("change")


def find_overwritten_lines(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the count and amount of lines overwritten by other organisations, per delivery and organisation.

    The load key excludes the organisation, so upserting a key also deletes other organisations' lines with that key.
    """
    load_key = list(EXPENSES.load_key)
    lines = (
        union_by_name([history, deliveries])
        .dropna(subset=load_key)
        .withColumnRenamed("co_siorg_n04", "organisation")
    )

    def next_delivery_date(*partition_columns: str) -> Column:
        return F.lead("delivered_on").over(
            Window.partitionBy(*partition_columns).orderBy("delivered_on")
        )

    replacements = (
        lines.select(*load_key, "delivered_on")
        .distinct()
        .withColumn("replaced_on", next_delivery_date(*load_key))
    )
    org_totals = lines.groupBy(*load_key, "organisation", "delivered_on")
    org_totals = org_totals.agg(
        F.count("*").alias("lines"), F.sum("va_custo").alias("amount")
    )
    org_totals = org_totals.withColumn(
        "redelivered_on", next_delivery_date(*load_key, "organisation")
    )
    return (
        lookup(
            org_totals,
            replacements.dropna(subset="replaced_on"),
            [*load_key, "delivered_on"],
            "inner",
        )
        .filter("replaced_on IS DISTINCT FROM redelivered_on")
        .groupBy(F.col("replaced_on").alias("delivered_on"), "organisation")
        .agg(
            F.sum("lines").alias("lost_lines"),
            sum_amount_or_zero("amount").alias("lost_amount"),
        )
    )
