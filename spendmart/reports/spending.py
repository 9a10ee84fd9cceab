"""Reports on monthly spending breakdowns and trends."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.calendar import month_index
from spendmart.functions.numbers import safe_divide, total, sum_amount_or_zero
from spendmart.operators.joins import lookup
from spendmart.operators.ranking import top_n_per_key
from spendmart.plans.expenses import (
    LEAF_COLUMN,
    MONTH_COLUMNS,
    filter_calendar_months,
    charges,
    cost_center,
    month_columns,
    path_columns,
)
from spendmart.schemas import TOTAL


def monthly_spend_by_path(raw_expenses: DataFrame) -> DataFrame:
    """Aggregate spending by month and hierarchy path. Unlike the monthly fact table, counts every line exactly once."""
    cost = F.col("va_custo")
    return raw_expenses.groupBy(*month_columns(), *path_columns()).agg(
        F.count("*").alias("line_count"),
        sum_amount_or_zero(F.when(cost > 0, cost)).alias("charges"),
        sum_amount_or_zero(F.when(cost < 0, cost)).alias("reversals"),
        sum_amount_or_zero(cost).alias("net_expense"),
    )


def cost_center_trend(raw_expenses: DataFrame) -> DataFrame:
    """Compute monthly net spending per cost centre, with prior-month, same-month-last-year and year-to-date values."""
    monthly = filter_calendar_months(raw_expenses).groupBy(
        cost_center(), *month_columns()
    )
    monthly = monthly.agg(
        sum_amount_or_zero("va_custo").alias("net_expense")
    ).withColumn("index", month_index(*MONTH_COLUMNS))
    cost_center_window = Window.partitionBy("cost_center").orderBy("index")
    ytd_window = Window.partitionBy("cost_center", "reference_year").orderBy("index")
    return monthly.withColumns(
        {
            "previous_month": F.max("net_expense").over(
                cost_center_window.rangeBetween(-1, -1)
            ),
            "previous_year": F.max("net_expense").over(
                cost_center_window.rangeBetween(-12, -12)
            ),
            "year_to_date": F.sum("net_expense").over(ytd_window).cast(TOTAL),
        }
    ).drop("index")


def top_natures(raw_expenses: DataFrame, natures_per_year: int = 5) -> DataFrame:
    """Return the top expense categories (natures) by cost per organisation and year, with their most frequent name."""
    group_keys = ["organisation", "reference_year"]
    lines = charges(raw_expenses.dropna(subset="co_natureza_despesa_deta")).selectExpr(
        "co_siorg_n04 AS organisation",
        "an_referencia AS reference_year",
        "co_natureza_despesa_deta AS nature",
        "no_natureza_despesa_deta AS name",
        "va_custo",
    )
    name_variants = lines.groupBy(*group_keys, "nature", "name")
    name_variants = name_variants.agg(
        F.count("*").alias("lines"), F.sum("va_custo").alias("amount")
    )
    name_sort_key = F.when(F.col("name").isNotNull(), F.struct(-F.col("lines"), "name"))
    natures = name_variants.groupBy(*group_keys, "nature")
    natures = natures.agg(
        F.min(name_sort_key)["name"].alias("nature_name"),
        total("amount").alias("total_expense"),
    )
    ranked = top_n_per_key(
        natures,
        group_keys,
        [F.desc("total_expense"), "nature"],
        natures_per_year,
        "nature_rank",
    )
    return lookup(
        ranked,
        lines.groupBy(*group_keys).agg(F.sum("va_custo").alias("whole")),
        group_keys,
    ).select(
        *group_keys,
        "nature_rank",
        "nature",
        "nature_name",
        "total_expense",
        safe_divide("total_expense", "whole").alias("share"),
    )


def detect_spikes(
    raw_expenses: DataFrame, factor: Decimal = Decimal("1.5"), min_history: int = 3
) -> DataFrame:
    """Find months in which a cost centre spent more than `factor` times its median over the previous twelve months."""
    monthly = filter_calendar_months(charges(raw_expenses)).groupBy(
        cost_center(), *month_columns()
    )
    monthly = monthly.agg(total("va_custo").alias("total_expense")).dropna(
        subset="cost_center"
    )
    trailing_window = (
        Window.partitionBy("cost_center")
        .orderBy(month_index(*MONTH_COLUMNS))
        .rangeBetween(-12, -1)
    )
    with_baseline = monthly.withColumn(
        "history", F.sort_array(F.collect_list("total_expense").over(trailing_window))
    ).selectExpr(
        *monthly.columns,
        "get(history, CAST((size(history) - 1) div 2 AS int)) AS usual_expense",
        "size(history) AS history_months",
    )
    return with_baseline.filter(
        (F.col("history_months") >= min_history)
        & (F.col("total_expense") > F.col("usual_expense") * F.lit(factor))
    )


def posting_lag(raw_expenses: DataFrame) -> DataFrame:
    """Break down each month's cost by posting lag in months, with the cumulative amount and share posted."""
    lines = filter_calendar_months(charges(raw_expenses)).filter(
        "an_emissao IS NOT NULL AND me_emissao BETWEEN 1 AND 12"
    )
    lag_months = month_index("an_emissao", "me_emissao") - month_index(
        "an_referencia", "me_referencia"
    )
    lag_totals = lines.groupBy(*month_columns(), lag_months.alias("lag_months"))
    lag_totals = lag_totals.agg(
        F.count("*").alias("line_count"), total("va_custo").alias("amount")
    )
    month_window = Window.partitionBy(*MONTH_COLUMNS)
    cumulative = F.sum("amount").over(month_window.orderBy("lag_months"))
    return lag_totals.withColumns(
        {
            "cumulative_amount": cumulative.cast(TOTAL),
            "posted_share": safe_divide(cumulative, F.sum("amount").over(month_window)),
        }
    )


def monthly_overview(daily_rides: DataFrame, monthly_expenses: DataFrame) -> DataFrame:
    """Join the ride and expense fact tables by month to compare taxi cost with public expenses."""
    rides = daily_rides.dropna(subset="date").groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    )
    rides = rides.agg(
        F.sum("rides_count").alias("rides"),
        total("total_rides_cost").alias("ride_cost"),
    )
    expenses = monthly_expenses.groupBy(
        F.col("reference_year").alias("year"), F.col("reference_month").alias("month")
    )
    expenses = expenses.agg(
        total("total_expense").alias("total_expense"),
        F.count_distinct(LEAF_COLUMN).alias("cost_centers"),
    )
    monthly = rides.join(expenses, ["year", "month"], "full")
    return monthly.withColumn(
        "ride_cost_ratio", safe_divide("ride_cost", "total_expense")
    )
