"""Line-level expense audits: monetary unit sampling and reversal matching."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.calendar import period
from spendmart.operators.sequences import repeat_rows, running_total
from spendmart.plans.expenses import MONTH_COLUMNS, charges, cost_center, month_columns
from spendmart.schemas import TOTAL


def monetary_unit_sample(
    raw_expenses: DataFrame, interval: Decimal = Decimal("100000.00")
) -> DataFrame:
    """Sample charges where the yearly running total crosses a multiple of `interval`, counting crossings in `hits`.

    Selection probability is proportional to the line amount, and the sample is deterministic. Identical lines are
    aggregated into one group, and only the sampled lines are expanded back into rows.
    """
    sort_columns = [*MONTH_COLUMNS, "cost_center", "nature", "amount"]
    lines = charges(raw_expenses).select(
        *month_columns(),
        cost_center(),
        F.col("co_natureza_despesa_deta").alias("nature"),
        F.col("va_custo").alias("amount"),
    )
    line_groups = lines.groupBy(*sort_columns).agg(
        F.count("*").alias("lines"), F.sum("amount").alias("run_amount")
    )
    order_within_year = [F.asc_nulls_last(name) for name in sort_columns[1:]]
    totals = running_total(
        line_groups, sort_columns[:1], order_within_year, "run_amount", "run_end"
    )
    totals = totals.withColumns(
        {"run_start": F.col("run_end") - F.col("run_amount"), "step": F.lit(interval)}
    )

    # Lines with amount >= interval are always sampled. Otherwise, each multiple within the group selects a distinct line.
    sampled = repeat_rows(
        totals, F.expr("least(lines, run_end div step - run_start div step)"), "nth"
    )
    line_number_sql = (
        "if(amount >= step, nth, (nth * step - run_start % step - 0.01) div amount + 1)"
    )
    sampled_totals = sampled.selectExpr(
        *sort_columns,
        "step",
        f"CAST(run_start + amount * {line_number_sql} AS {TOTAL}) AS running_total",
    )
    return sampled_totals.withColumn(
        "hits", F.expr("running_total div step - (running_total - amount) div step")
    ).drop("step")


def match_reversals(raw_expenses: DataFrame) -> DataFrame:
    """Return each reversal with the period of its matching charge, or null if it is unmatched.

    Matching is FIFO: a reversal matches the earliest unmatched charge with the same cost centre, nature and amount in
    the same or an earlier period. It is computed from per-period counts. Charges and matchable reversals are each
    assigned sequence numbers (`ticket`) 1, 2, ... in period order. Equal numbers match, so merging the two sets of
    sequence ranges produces all pairs.
    """
    match_key = ["cost_center", "nature", "amount"]
    cost = F.col("va_custo")
    lines = raw_expenses.select(
        cost_center(),
        F.col("co_natureza_despesa_deta").alias("nature"),
        F.abs(cost).alias("amount"),
        period("an_referencia", "me_referencia").alias("period"),
        cost,
    ).filter(
        "va_custo < 0 OR (va_custo > 0 AND cost_center IS NOT NULL AND nature IS NOT NULL)"
    )
    period_counts = lines.groupBy(*match_key, "period")
    period_counts = period_counts.agg(
        F.count_if(cost > 0).alias("charges"), F.count_if(cost < 0).alias("reversals")
    )

    key_window = Window.partitionBy(*match_key)
    period_window = key_window.orderBy("period")
    cumulative_counts = (
        period_counts.withColumns(
            {
                "charged": F.sum("charges").over(period_window),
                "reversed": F.sum("reversals").over(period_window),
                "has_reversal": F.max("reversals").over(key_window) > 0,
            }
        )
        .filter("has_reversal")
        # The cumulative unmatched count is the running maximum of the excess of reversals over charges.
        .withColumn(
            "unmatched",
            F.greatest(
                F.max(F.col("reversed") - F.col("charged")).over(period_window),
                F.lit(0),
            ),
        )
        .withColumn(
            "newly_unmatched",
            F.col("unmatched") - F.lag("unmatched", 1, 0).over(period_window),
        )
    )
    range_ends = cumulative_counts.selectExpr(
        *match_key,
        "stack(2, charged, period, NULL, 0L, reversed - unmatched, NULL, period, newly_unmatched) "
        "AS (ticket, charge_period, reversal_period, unmatched)",
    )
    descending_window = key_window.orderBy(F.desc("ticket"))
    matched_ranges = range_ends.withColumns(
        {
            "matched": F.col("ticket") - F.lead("ticket", 1, 0).over(descending_window),
            "charged_in": F.min("charge_period").over(descending_window),
            "reversed_in": F.min("reversal_period").over(descending_window),
        }
    )
    reversal_counts = matched_ranges.selectExpr(
        *match_key,
        "stack(2, reversed_in, charged_in, matched, reversal_period, NULL, unmatched) "
        "AS (reversal_period, charge_period, reversals)",
    )
    return repeat_rows(
        reversal_counts.dropna(subset="reversal_period"), F.col("reversals"), "nth"
    ).drop("reversals", "nth")
