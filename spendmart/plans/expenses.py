"""The expense warehouse: cost centres, their hierarchy paths, expenses and the monthly fact."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.hierarchy import deepest_level_value, forward_fill_levels
from spendmart.functions.keys import natural_key, row_fingerprint, surrogate_key
from spendmart.functions.numbers import total
from spendmart.operators.ranking import deduplicate_by_key
from spendmart.schemas import AMOUNT, EXPENSES, TOTAL, UNIT_CODES, UNIT_NAMES
from spendmart.storage.warehouse import Table

MONTH_COLUMNS = ("reference_year", "reference_month")
LEVEL_COLUMNS = (
    "first_level_cost_center",
    "second_level_cost_center",
    "third_level_cost_center",
    "fourth_level_cost_center",
)
LEAF_COLUMN = LEVEL_COLUMNS[-1]
MONTH_DDL = "reference_year int, reference_month int"
LEVELS_DDL = ", ".join(f"{level} string" for level in LEVEL_COLUMNS)

Grain = Literal["key", "line"]

DIM_COST_CENTERS = Table("dim_cost_centers", "id string, name string")
DIM_COST_CENTERS_RELATIONSHIP = Table(
    "dim_cost_centers_relationship", f"id string, {LEVELS_DDL}"
)
DIM_EXPENSES = Table(
    "dim_expenses",
    f"id string, {MONTH_DDL}, cost_center string, expense_category string, expense_detail string, "
    f"expense_value {AMOUNT}",
)
FACT_MONTHLY_EXPENSES = Table(
    "fact_monthly_expenses", f"{MONTH_DDL}, {LEVELS_DDL}, total_expense {TOTAL}"
)


def month_columns() -> list[Column]:
    """Return the raw reference year and month columns, aliased to their warehouse names."""
    return [
        F.col("an_referencia").alias("reference_year"),
        F.col("me_referencia").alias("reference_month"),
    ]


def path_columns() -> list[Column]:
    """Return a raw line's four-level hierarchy path, with missing levels forward-filled from their parent."""
    return [
        code.alias(level)
        for code, level in zip(
            forward_fill_levels(UNIT_CODES), LEVEL_COLUMNS, strict=True
        )
    ]


def cost_center() -> Column:
    """Return the cost centre a raw line is booked to: the leaf of its hierarchy path."""
    return forward_fill_levels(UNIT_CODES)[-1].alias("cost_center")


def charges(raw_expenses: DataFrame) -> DataFrame:
    """Keep raw lines with a positive cost. Reversals are excluded, not netted."""
    return raw_expenses.filter(F.col("va_custo") > 0)


def filter_calendar_months(raw_expenses: DataFrame) -> DataFrame:
    """Keep raw lines for January to December, excluding closing periods such as month 13."""
    return raw_expenses.filter(F.col("me_referencia").between(1, 12))


def dim_cost_centers(raw_expenses: DataFrame) -> DataFrame:
    """Return each booked cost centre with the name that sorts first. Unnamed ones inherit an ancestor's name."""
    cost_centers = raw_expenses.select(
        F.coalesce(deepest_level_value(UNIT_CODES), F.lit("")).alias("id"),
        F.coalesce(deepest_level_value(UNIT_CODES, UNIT_NAMES), F.lit("")).alias(
            "name"
        ),
    )
    # Selecting the minimum string requires a sort, so first reduce the input to its few distinct (id, name) pairs.
    return deduplicate_by_key(cost_centers.distinct(), ["id"])


def dim_cost_centers_relationship(raw_expenses: DataFrame) -> DataFrame:
    """Return every distinct hierarchy path. A reparented cost centre is the leaf of several paths."""
    return (
        raw_expenses.select(path_columns())
        .distinct()
        .select(surrogate_key(*LEVEL_COLUMNS).alias("id"), *LEVEL_COLUMNS)
    )


def build_expense_candidates(
    raw_expenses: DataFrame, grain: Grain = "key"
) -> DataFrame:
    """Map every charge to the expense dimension's schema, with the unhashed natural key as `id`."""
    nature_col = "co_natureza_despesa_deta"
    expense_key = {
        "key": natural_key(
            "co_situacao_icc", nature_col, "me_referencia", "an_referencia", nature_col
        ),
        "line": natural_key(row_fingerprint(EXPENSES.columns)),
    }[grain]
    return charges(raw_expenses).select(
        expense_key.alias("id"),
        *month_columns(),
        cost_center(),
        F.col("no_esfera_orcamentaria").alias("expense_category"),
        F.col("no_natureza_despesa_deta").alias("expense_detail"),
        F.col("va_custo").alias("expense_value"),
    )


def dim_expenses(raw_expenses: DataFrame, grain: Grain = "key") -> DataFrame:
    """Deduplicate charges by accounting status, expense nature and month, keeping the row that sorts first.

    This key excludes the cost centre, so totals understate spending when several lines share a key. With `grain="line"`,
    every distinct line is kept.
    """
    return deduplicate_by_key(
        build_expense_candidates(raw_expenses, grain), ["id"]
    ).withColumn("id", surrogate_key("id"))


def fact_monthly_expenses(expenses: DataFrame, paths: DataFrame) -> DataFrame:
    """Sum expenses by month and hierarchy path. A cost centre with several paths is counted in full under each.

    Expenses are pre-aggregated by cost centre and month, so a hot key contributes only one row per month to the join.
    """
    monthly_totals = expenses.groupBy(*MONTH_COLUMNS, "cost_center").agg(
        F.sum("expense_value").alias("amount")
    )
    with_paths = monthly_totals.join(
        paths.select(*LEVEL_COLUMNS), F.col("cost_center") == F.col(LEAF_COLUMN), "left"
    )
    return with_paths.groupBy(*MONTH_COLUMNS, *LEVEL_COLUMNS).agg(
        total("amount").alias("total_expense")
    )


def build_monthly_expenses(raw_expenses: DataFrame, grain: Grain = "key") -> DataFrame:
    """Build the monthly fact directly from the raw table, without persisted dimensions or data quality checks."""
    return fact_monthly_expenses(
        dim_expenses(raw_expenses, grain), dim_cost_centers_relationship(raw_expenses)
    )
