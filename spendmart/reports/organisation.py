"""Reports on the organisational unit hierarchy: rollups, change history and transitive closure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.calendar import period
from spendmart.functions.hierarchy import null_if_absent, parent_codes
from spendmart.functions.numbers import safe_divide, total
from spendmart.operators.graph import transitive_closure
from spendmart.operators.joins import lookup
from spendmart.operators.ranking import deduplicate_by_key
from spendmart.plans.expenses import LEVEL_COLUMNS, MONTH_COLUMNS
from spendmart.schemas import UNIT_CODES, UNIT_NAMES
from spendmart.storage.scratch import checkpoint


def hierarchy_rollup(monthly_expenses: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Roll up the monthly fact table at every `depth`, from the monthly total (0) to full paths (4).

    Each row includes its unit name and its share of the parent total.
    """
    grouping_sets = [
        [*MONTH_COLUMNS, *LEVEL_COLUMNS[:depth]]
        for depth in range(len(LEVEL_COLUMNS) + 1)
    ]
    subtotals = checkpoint(
        monthly_expenses.groupingSets(
            grouping_sets, *MONTH_COLUMNS, *LEVEL_COLUMNS
        ).agg(
            (len(LEVEL_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            total("total_expense").alias("total_expense"),
        )
    )
    depth = F.col("depth")
    path = F.array(*LEVEL_COLUMNS)
    parent_totals = subtotals.filter(depth < len(LEVEL_COLUMNS)).select(
        *MONTH_COLUMNS,
        F.slice(path, 1, depth).alias("above"),
        F.col("total_expense").alias("parent_total")
    )
    parent_path = F.when(depth > 0, F.slice(path, 1, depth - 1))
    units = subtotals.withColumns({"above": parent_path, "id": F.get(path, depth - 1)})
    enriched = lookup(
        lookup(units, parent_totals, [*MONTH_COLUMNS, "above"]), cost_centers, ["id"]
    )
    share = safe_divide("total_expense", "parent_total").alias("parent_share")
    return enriched.select(
        *MONTH_COLUMNS, "depth", *LEVEL_COLUMNS, "name", "total_expense", share
    )


def unit_history(raw_expenses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each unit from its most frequent (name, parent) pair in each month."""
    counts = (
        _unpivot_unit_levels(raw_expenses)
        .dropna(subset="name")
        .groupBy("code", "period", "name", "parent")
        .count()
    )
    snapshots = deduplicate_by_key(
        counts,
        ["code", "period"],
        [F.desc("count"), "name", F.asc_nulls_last("parent")],
    )

    unit_window = Window.partitionBy("code").orderBy("period")
    attributes = F.struct("name", "parent")
    is_new_version = ~attributes.eqNullSafe(F.lag(attributes).over(unit_window))
    flagged = snapshots.withColumns(
        {
            "opens": is_new_version,
            "is_last": F.lead("period").over(unit_window).isNull(),
        }
    )
    versions = flagged.withColumn(
        "version", F.count_if("opens").over(unit_window).cast("int")
    )
    return versions.groupBy("code", "version", "name", "parent").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.max("is_last").alias("is_current"),
    )


def unit_closure(raw_expenses: DataFrame) -> DataFrame:
    """Build the closure table of ancestor-descendant unit pairs across all periods, flagging pairs in a cycle."""
    closure = transitive_closure(
        _unpivot_unit_levels(raw_expenses).selectExpr(
            "parent AS ancestor", "code AS descendant"
        )
    )
    ancestor = F.col("ancestor")
    descendant = F.col("descendant")
    distance = F.col("distance")
    pairs = closure.groupBy(
        F.least(ancestor, descendant).alias("one"),
        F.greatest(ancestor, descendant).alias("other"),
    )
    pair_distances = pairs.agg(
        F.min(F.when(ancestor < descendant, distance)).alias("there"),
        F.min(F.when(ancestor > descendant, distance)).alias("back"),
    )
    return pair_distances.selectExpr(
        "stack(2, one, other, there, other, one, back) AS (ancestor, descendant, distance)",
        "there IS NOT NULL AND back IS NOT NULL AS in_cycle",
    ).dropna(subset="distance")


def _unpivot_unit_levels(raw_expenses: DataFrame) -> DataFrame:
    """Unpivot to one row per expense line and populated hierarchy level, with `period`, `code`, `name` and `parent`."""
    levels = [
        F.struct(
            null_if_absent(code).alias("code"),
            F.col(name).alias("name"),
            parent.alias("parent"),
        )
        for code, name, parent in zip(
            UNIT_CODES, UNIT_NAMES, parent_codes(UNIT_CODES), strict=True
        )
    ]
    reference_period = period("an_referencia", "me_referencia").alias("period")
    return raw_expenses.select(reference_period, F.inline(F.array(*levels))).dropna(
        subset="code"
    )
