"""Row-level reconciliation of stored expenses against the latest data from the source feed.

The load key excludes the organisation, so an upsert can delete another organisation's lines. It also never deletes
lines whose key is no longer in the feed. This audit measures both effects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.keys import row_fingerprint
from spendmart.functions.numbers import sum_or_zero, sum_amount_or_zero
from spendmart.operators.joins import IdSet, union_by_name
from spendmart.operators.validation import filter_valid_records
from spendmart.schemas import EXPENSES
from spendmart.sources.paged_feed import (
    latest_usable_pages,
    count_page_errors,
    read_page_items,
)
from spendmart.storage.scratch import Workspace, checkpoint

GROUP_COLUMNS = ("organisation", "reference_year", "reference_month")


def find_source_mismatches(
    stored: DataFrame, responses: DataFrame, max_errors: int = EXPENSES.max_errors
) -> DataFrame:
    """Count matched, missing and extra lines in `stored` for each organisation and month covered by the feed.

    Source lines are the valid records from the latest loadable fetch per organisation and month. Lines that are equal
    in every column are matched one-to-one. Each line is grouped by its own organisation and reference month values.
    """
    with Workspace(stored.sparkSession) as workspace:
        items = workspace.stage(read_page_items(responses, EXPENSES).drop("record"))
        pages = workspace.stage(
            latest_usable_pages(count_page_errors(items), workspace, max_errors)
        )
        source_lines = _select_comparison_lines(
            filter_valid_records(IdSet(pages.select("response_id")).keep(items)), "sent"
        )
        fetched_months = pages.select("organizacao", "ano", "mes", F.lit(True)).toDF(
            *GROUP_COLUMNS, "asked"
        )

        line_counts = union_by_name(
            [source_lines, _select_comparison_lines(stored, "stored"), fetched_months]
        ).groupBy(*GROUP_COLUMNS, "line", "cost")
        line_counts = line_counts.agg(
            *(F.count(side).alias(side) for side in ("sent", "stored", "asked"))
        )

        def excess_count(left: str, right: str) -> Column:
            return F.greatest(F.col(left) - F.col(right), F.lit(0))

        missing = excess_count("sent", "stored")
        extra = excess_count("stored", "sent")
        monthly_stats = line_counts.groupBy(*GROUP_COLUMNS).agg(
            sum_or_zero(F.least("sent", "stored")).alias("matched_lines"),
            sum_or_zero(missing).alias("missing_lines"),
            sum_or_zero(extra).alias("extra_lines"),
            sum_amount_or_zero(missing * F.col("cost")).alias("missing_cost"),
            sum_amount_or_zero(extra * F.col("cost")).alias("extra_cost"),
            F.expr("sum(sent + asked) > 0").alias("covered"),
        )
        return checkpoint(monthly_stats.filter("covered").drop("covered"))


def _select_comparison_lines(expenses: DataFrame, side: str) -> DataFrame:
    columns = (
        "co_siorg_n04",
        "an_referencia",
        "me_referencia",
        row_fingerprint(EXPENSES.columns),
        "va_custo",
    )
    return expenses.select(*columns, F.lit(True)).toDF(
        *GROUP_COLUMNS, "line", "cost", side
    )
