"""Raw ride and expense table definitions, and upserts of typed daily deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.calendar import Month, in_months
from spendmart.jobs.loading import OUTCOME_COLUMNS, REJECT_COLUMNS, LoadLedger
from spendmart.operators.merge import Upsert
from spendmart.schemas import EXPENSES, RIDES, TIMESTAMP, Feed
from spendmart.session import lent_settings
from spendmart.sources.files import ARCHIVE_COLUMNS, FETCH_COLUMNS
from spendmart.sources.paged_feed import FETCH_KEY
from spendmart.storage.warehouse import (
    SORT_SPLIT_SETTINGS,
    Partition,
    Table,
    Transaction,
    Warehouse,
    month_partitioning,
)


@dataclass(frozen=True)
class RawTable:
    """A feed's raw table and the `ledger` that tracks its ingested loads.

    Columns outside the feed schema are lineage columns that identify each row's source load. Of these, the
    `version` columns define the load order.
    """

    feed: Feed
    table: Table
    version: tuple[str, ...]
    ledger: LoadLedger

    def with_lineage(self, df: DataFrame) -> DataFrame:
        """Align `df` to the table schema, filling missing lineage columns with null."""
        schema = self.table.schema
        provided_columns = {*self.feed.columns, *df.columns}
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in provided_columns
        }
        return df.withColumns(missing_columns).selectExpr(*schema.names)

    def delivered(self, df: DataFrame, at: str = "delivered_on") -> DataFrame:
        """Set `delivered_at` from column `at` and align `df` to the table schema. Dates are cast to midnight."""
        return self.with_lineage(
            df.withColumn("delivered_at", F.col(at).cast(TIMESTAMP))
        )

    def upsert(self, partial: bool = False) -> Upsert:
        return Upsert(self.feed.load_key, self.version, partial)

    def load(
        self,
        transaction: Transaction,
        df: DataFrame,
        at: str = "delivered_on",
        partial: bool = False,
    ) -> set[Partition]:
        """Upsert `df` in the order of column `at`, and return the partitions that changed."""
        return self.upsert(partial).apply(
            transaction, self.table, self.delivered(df, at)
        )

    def start_over(self, transaction: Transaction) -> None:
        """Drop and recreate the table, its load log and its quarantine table, so loads can be re-ingested."""
        for table in (self.table, self.ledger.log, self.ledger.quarantine):
            transaction.reset(table)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table without its lineage columns."""
        return warehouse.read(self.table).selectExpr(*self.feed.columns)


# Most corrections affect recent rides, so partitioning by month lets upserts skip older data.
RAW_RIDES = RawTable(
    RIDES,
    Table(
        "raw_rides",
        f"{RIDES.ddl}, delivered_at timestamp_ntz, archive_id bigint",
        {"request_month": "year(data_abertura) * 100 + month(data_abertura)"},
    ),
    version=("delivered_at", "archive_id"),
    ledger=LoadLedger(
        key=("archive_id",),
        log=Table("ride_archive_loads", f"{ARCHIVE_COLUMNS}, {OUTCOME_COLUMNS}"),
        quarantine=Table(
            "ride_archive_rejects",
            f"archive_id bigint, record_number bigint, {REJECT_COLUMNS}",
        ),
    ),
)
RAW_EXPENSES = RawTable(
    EXPENSES,
    Table(
        "raw_expenses",
        f"{EXPENSES.ddl}, delivered_at timestamp_ntz, organizacao string, ano int, mes int",
        month_partitioning("an_referencia", "me_referencia"),
    ),
    version=("delivered_at",),
    ledger=LoadLedger(
        key=FETCH_KEY,
        # Only entries for incomplete fetches are ever updated, so they get their own partition.
        log=Table(
            "expense_fetch_loads",
            f"{FETCH_COLUMNS}, responses bigint, resume_offset bigint, {OUTCOME_COLUMNS}",
            {"complete": "int(resume_offset IS NULL)"},
        ),
        quarantine=Table(
            "expense_fetch_rejects",
            f"{FETCH_COLUMNS}, response_id bigint, item_number bigint, {REJECT_COLUMNS}",
        ),
    ),
)


def reset_raw_table(raw_table: RawTable, warehouse: Warehouse) -> None:
    with warehouse.transaction() as transaction:
        raw_table.start_over(transaction)


def import_history(
    raw_table: RawTable, history_df: DataFrame, warehouse: Warehouse
) -> None:
    """Reset the table and backfill it from the typed `history_df`. These rows are treated as older than any load."""
    with lent_settings(
        warehouse.spark, SORT_SPLIT_SETTINGS
    ), warehouse.transaction() as transaction:
        raw_table.start_over(transaction)
        transaction.replace(
            raw_table.table,
            raw_table.with_lineage(history_df),
            clustered=raw_table.table.is_clustered(history_df),
        )


def apply_deliveries(
    raw_table: RawTable, deliveries_df: DataFrame, warehouse: Warehouse
) -> set[Partition]:
    """Upsert typed rows by the feed's load key, in order of `delivered_on`. Returns the changed partitions."""
    with warehouse.transaction() as transaction:
        return raw_table.load(transaction, deliveries_df)


def preview_deliveries(
    raw_table: RawTable, history_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Return the rows that `apply_deliveries` would produce on top of `history_df`, without writing anything."""
    return (
        raw_table.upsert()
        .merge(raw_table.with_lineage(history_df), raw_table.delivered(deliveries_df))
        .selectExpr(*raw_table.feed.columns)
    )


def read_expense_months(warehouse: Warehouse, start: Month, end: Month) -> DataFrame:
    """Read expense lines from month `start` to `end` inclusive, pruning the partitions of other months."""

    def may_overlap(year: int | None, month: int | None) -> bool:
        return year is None or (
            start[0] <= year <= end[0]
            and (month is None or start <= (year, month) <= end)
        )

    snapshot = warehouse.snapshot()
    table = RAW_EXPENSES.table
    expenses_df = snapshot.read(
        table,
        {
            partition
            for partition in snapshot.partitions(table)
            if may_overlap(*partition)
        },
    )
    return expenses_df.selectExpr(*EXPENSES.columns).filter(
        in_months("an_referencia", "me_referencia", start, end)
    )
