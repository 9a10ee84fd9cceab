"""Monthly spending forecasts per organisation.

A single organisation's history is too short and noisy to estimate seasonality, but all organisations share the same
seasonal pattern. The forecast is therefore top-down: the overall total for the same month last year, multiplied by the
recent year-over-year growth factor and the organisation's projected share of the total.
"""

from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.calendar import Month, month_index
from spendmart.functions.hierarchy import null_if_absent
from spendmart.functions.numbers import total, sum_amount_or_zero
from spendmart.models.evaluation import Evaluation
from spendmart.operators.joins import broadcast_if_small
from spendmart.plans.expenses import MONTH_DDL, filter_calendar_months, charges
from spendmart.schemas import TOTAL
from spendmart.storage.scratch import checkpoint
from spendmart.storage.warehouse import Table, Warehouse

# Month offsets are relative to the last month of history (offset 0).
LAST_YEAR_OFFSETS = range(-11, 1)
# All history is used. Beyond this many recent months, weights decay with a one-year half-life.
RECENT_MONTHS = 24

FORECASTS = Table(
    "expense_forecasts",
    f"organisation string, {MONTH_DDL}, actual {TOTAL}, forecast double, baseline double",
)


def forecast_spending(
    raw_expenses: DataFrame, history_through: Month, horizon: int = 3
) -> DataFrame:
    """Return `forecast` and `actual` charges over the next `horizon` months for each organisation with history.

    `baseline` is the organisation's mean monthly spend over the last twelve months of history.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the horizon must be from 1 to 12 months")
    origin = history_through[0] * 12 + history_through[1]
    month, amount = F.col("month"), F.col("amount")
    line_items = filter_calendar_months(charges(raw_expenses)).select(
        null_if_absent("co_siorg_n04").alias("organisation"),
        (month_index("an_referencia", "me_referencia") - origin).alias("month"),
        "va_custo",
    )
    spend = checkpoint(
        line_items.dropna()
        .groupBy("organisation", "month")
        .agg(total("va_custo").alias("amount"))
    )
    weight = F.pow(0.5, F.greatest(1 - RECENT_MONTHS - month, F.lit(0)) / 12)
    monthly_totals = (
        spend.filter(month <= 0)
        .groupBy("month")
        .agg(F.sum(amount).cast("double").alias("total"))
    )
    monthly_totals = checkpoint(monthly_totals.withColumn("weight", weight))
    last_year_totals = dict(
        monthly_totals.filter(month.isin(*LAST_YEAR_OFFSETS))
        .select("month", "total")
        .collect()
    )
    growth = _annual_growth_factor(monthly_totals)

    org_stats = (
        spend.join(broadcast_if_small(monthly_totals), "month", "left")
        .groupBy("organisation")
        .agg(
            F.min("month").alias("first_month"),
            (
                sum_amount_or_zero(F.when(month.isin(*LAST_YEAR_OFFSETS), amount)).cast(
                    "double"
                )
                / 12
            ).alias("baseline"),
            F.array(
                *(
                    sum_amount_or_zero(F.when(month == step, amount))
                    for step in range(1, horizon + 1)
                )
            ).alias("actuals"),
            _forecast_share(monthly_totals, at=(1 + horizon) / 2).alias("share"),
        )
    )
    forecasts = [
        F.struct(
            F.lit((origin + step - 1) // 12).alias("reference_year"),
            F.lit((origin + step - 1) % 12 + 1).alias("reference_month"),
            F.col("actuals")[step - 1].alias("actual"),
            F.round(
                F.col("share") * _forecast_total(last_year_totals, growth, step), 2
            ).alias("forecast"),
        )
        for step in range(1, horizon + 1)
    ]
    return org_stats.filter("first_month <= 0").select(
        "organisation", F.inline(F.array(*forecasts)), "baseline"
    )


def publish_forecast(
    raw_expenses: DataFrame,
    warehouse: Warehouse,
    history_through: Month,
    horizon: int = 3,
) -> Evaluation:
    """Save the output of `forecast_spending` and evaluate the forecast and baseline against actuals."""
    with warehouse.transaction() as transaction:
        transaction.replace(
            FORECASTS, forecast_spending(raw_expenses, history_through, horizon)
        )
        errors = transaction.read(FORECASTS).selectExpr(
            "sum(abs(forecast - actual))", "sum(abs(baseline - actual))"
        )
        return Evaluation("total absolute error", *errors.first()).record(
            transaction, FORECASTS
        )


def _annual_growth_factor(monthly_totals: DataFrame) -> float:
    """Compute the weighted year-over-year growth factor across all months that have a prior-year total."""
    paired = monthly_totals.join(
        monthly_totals.selectExpr("month + 12 AS month", "total AS earlier"), "month"
    )
    current_sum, prior_year_sum = (
        _deterministic_sum(F.col("weight") * F.col(name))
        for name in ("total", "earlier")
    )
    return paired.select(F.try_divide(current_sum, prior_year_sum)).first()[0] or 1.0


def _forecast_total(
    last_year_totals: Mapping[int, float], growth: float, step: int
) -> float:
    """Forecast overall spend `step` months ahead, using the recent mean if the prior-year month is missing."""
    if step - 12 in last_year_totals:
        return last_year_totals[step - 12] * growth
    return fmean(last_year_totals.values()) if last_year_totals else 0.0


def _forecast_share(monthly_totals: DataFrame, at: float) -> Column:
    """Build an aggregate expression for an organisation's projected median share of the total at month offset `at`.

    Fits a weighted linear trend to the monthly shares and shrinks the slope according to its signal-to-noise ratio.
    Volatile spending is skewed, so the result is then scaled from the mean to the median of a log-normal distribution.
    """
    month, weight = F.col("month"), F.col("weight")
    weight_sum, first_moment, second_moment = monthly_totals.select(
        *(_deterministic_sum(weight * F.pow(month, power)) for power in range(3))
    ).first()
    if not weight_sum:
        return F.lit(0.0)
    mean_month = first_moment / weight_sum
    month_ss = max(second_moment - first_moment * mean_month, 0) or 1
    share = F.col("amount") / F.col("total")

    mean = F.sum(weight * share) / weight_sum
    slope = F.sum(weight * share * (month - mean_month)) / month_ss
    explained_ss = slope * slope * month_ss
    residual_var = F.abs(
        F.sum(weight * share * share) - mean * mean * weight_sum - explained_ss
    ) / max(weight_sum - 2, 1)
    shrinkage_factor = F.greatest(
        1 - F.try_divide(residual_var, explained_ss), F.lit(0)
    )
    median_factor = F.try_divide(mean, F.sqrt(mean * mean + residual_var))
    return F.greatest(
        (mean + shrinkage_factor * slope * (at - mean_month)) * median_factor, F.lit(0)
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")
