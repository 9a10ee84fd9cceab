"""End-to-end job scenarios. Each runs on the input tables in `data_dir` against its own temporary warehouse and returns
the published results."""

import datetime
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.calendar import Month, to_date
from spendmart.functions.numbers import total, sum_amount_or_zero
from spendmart.jobs.daily import run_expenses_daily, run_rides_daily
from spendmart.jobs.expense_ingestion import (
    ingest_expenses,
    land_expense_fetches,
    rebuild_expenses,
)
from spendmart.jobs.expense_landing import (
    LANDED_FETCHES,
    parse_landed_lines,
    read_landed_lines,
)
from spendmart.jobs.file_loads import (
    EXPENSE_FILES,
    RIDE_FILES,
    FileFeed,
    backfill_expenses,
    load_files,
    mirror_json_lines,
    quarantine_invalid_records,
    replay_ride_quarantine,
)
from spendmart.jobs.incremental_expenses import (
    LIVE_MONTHLY_EXPENSES,
    build_monthly_expenses,
    refresh_monthly_expenses,
)
from spendmart.jobs.json_lines import JSON_LINES, read_json_lines, write_json_lines
from spendmart.jobs.marts import (
    Mart,
    stage_dimensions,
    define_expenses_mart,
    rebuild_mart,
    define_rides_mart,
)
from spendmart.jobs.raw_tables import (
    RAW_EXPENSES,
    RAW_RIDES,
    RawTable,
    apply_deliveries,
    import_history,
    read_expense_months,
)
from spendmart.jobs.ride_history import RIDE_VERSIONS, record_ride_versions
from spendmart.jobs.ride_ingestion import (
    LANDED_SNAPSHOTS,
    UNUSABLE_ARCHIVES,
    ingest_rides,
    land_ride_archives,
    rebuild_rides,
)
from spendmart.operators.gates import (
    Check,
    DataQualityError,
    UniqueKeyCheck,
    check_not_empty,
)
from spendmart.operators.joins import lookup, union_by_name
from spendmart.operators.validation import LOADED, UNLIMITED_ERRORS
from spendmart.plans.expenses import FACT_MONTHLY_EXPENSES, LEVEL_COLUMNS, MONTH_COLUMNS
from spendmart.plans.rides import FACT_DAILY_RIDES
from spendmart.schemas import RIDES, TOTAL
from spendmart.session import run_concurrently, create_small_df
from spendmart.sources.archives import verified_digests
from spendmart.sources.files import find_input, read_input
from spendmart.sources.paged_feed import FETCH_KEY
from spendmart.storage.warehouse import Warehouse

RUN_DATE = datetime.date(2023, 1, 8)
RESTART_DATE = datetime.date(2023, 1, 5)
DELAYED_DATE = datetime.date(2023, 1, 3)


def job_ingest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archives and return the raw ride table."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_RIDES)
    ingest_rides(read_input(spark, data_dir, "ride_archives"), warehouse)
    return RAW_RIDES.read(warehouse)


def job_ingest_rides_restart(
    spark: SparkSession, data_dir: str, restart_date: datetime.date = RESTART_DATE
) -> DataFrame:
    """Return the load log after a run that stops before `restart_date`, a catch-up run and a no-op run."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_RIDES)
    archives = read_input(spark, data_dir, "ride_archives")
    for batch in (
        archives.filter(to_date("downloaded_at") < restart_date),
        archives,
        archives,
    ):
        ingest_rides(batch, Warehouse(spark, warehouse.root))
    row_counts = (
        warehouse.read(RAW_RIDES.table)
        .groupBy("archive_id")
        .agg(F.count("*").alias("rows_in_table"))
    )
    loads = warehouse.read(RAW_RIDES.ledger.log).drop("file_name", "downloaded_at")
    return loads.join(row_counts, "archive_id", "left").fillna(0, ["rows_in_table"])


def job_ingest_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all fetches and return the raw expense table."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_EXPENSES)
    ingest_expenses(read_input(spark, data_dir, "expense_pages"), warehouse)
    return RAW_EXPENSES.read(warehouse)


def job_ingest_expenses_restart(
    spark: SparkSession,
    data_dir: str,
    restart_date: datetime.date = RESTART_DATE,
    delayed_date: datetime.date = DELAYED_DATE,
) -> DataFrame:
    """Return the load log after a run that stops before `restart_date`, a catch-up run and a no-op run.

    For fetches started on `delayed_date`, only the first page is available to the first run.
    """
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_EXPENSES)
    responses = read_input(spark, data_dir, "expense_pages")
    fetch_date = to_date("fetched_at")
    first_batch = responses.filter(
        (fetch_date < restart_date)
        & ((fetch_date != delayed_date) | (F.col("page_offset") == 0))
    )
    for batch in (first_batch, responses, responses):
        ingest_expenses(batch, Warehouse(spark, warehouse.root))

    fetch_totals = (
        warehouse.read(RAW_EXPENSES.table)
        .withColumnRenamed("delivered_at", "fetched_at")
        .groupBy(*FETCH_KEY)
    )
    fetch_totals = fetch_totals.agg(
        F.count("*").alias("rows"), total("va_custo").alias("cost")
    )
    loads = warehouse.read(RAW_EXPENSES.ledger.log).join(
        fetch_totals, list(FETCH_KEY), "left"
    )
    return loads.selectExpr(
        *FETCH_KEY,
        "if(resume_offset IS NULL, status, 'incomplete') AS status",
        "valid_records",
        "invalid_records",
        "if(resume_offset IS NULL, run_number, NULL) AS run_number",
        "coalesce(rows, 0) AS rows_in_table",
        "coalesce(cost, 0) AS cost_in_table",
    )


def job_rebuild_rides_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the raw ride table using only each export's landed snapshot."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_RIDES)
    land_ride_archives(read_input(spark, data_dir, "ride_archives"), warehouse)
    rebuild_rides(warehouse, warehouse)
    return RAW_RIDES.read(warehouse)


def job_rebuild_expenses_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the raw expense table using only each organisation's landed months."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_EXPENSES)
    land_expense_fetches(read_input(spark, data_dir, "expense_pages"), warehouse)
    rebuild_expenses(warehouse, warehouse)
    return RAW_EXPENSES.read(warehouse)


def job_replay_ride_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine twice, allowing locale-specific number and date formats, and return the recovered rides."""
    warehouse = Warehouse.temporary(spark)
    load_files(
        RIDE_FILES,
        read_input(spark, data_dir, "ride_csv_files"),
        warehouse,
        UNLIMITED_ERRORS,
    )
    for _ in range(2):
        replay_ride_quarantine(warehouse)
    return warehouse.read(RIDE_FILES.rows).filter("recovered").drop("recovered")


def job_backfill_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw expense table from the landed monthly files and return it."""
    warehouse = Warehouse.temporary(spark)
    backfill_expenses(read_input(spark, data_dir, "expense_files"), warehouse)
    return RAW_EXPENSES.read(warehouse)


def job_rides_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ride mart and return the daily fact table, which is empty if a quality gate fails."""
    return _rebuild_and_read_fact(spark, data_dir, define_rides_mart())


def job_expenses_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the expense mart and return the monthly fact table, which is empty if a quality gate fails."""
    return _rebuild_and_read_fact(spark, data_dir, define_expenses_mart())


def job_rides_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ride pipeline and return the daily fact table, which is empty if a quality gate fails."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_RIDES)
    with suppress(DataQualityError):
        run_rides_daily(read_input(spark, data_dir, "ride_archives"), warehouse)
    return warehouse.read(FACT_DAILY_RIDES)


def job_expenses_daily_run(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Run the daily expense pipeline and return the monthly fact table, which is empty if a quality gate fails."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_EXPENSES)
    with suppress(DataQualityError):
        run_expenses_daily(
            read_input(spark, data_dir, "expense_pages"), warehouse, run_date
        )
    return warehouse.read(FACT_MONTHLY_EXPENSES)


def job_rides_mart_gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ride mart before and after the deliveries, and report candidate and published results per table."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_RIDES)
    mart = define_rides_mart()
    initial_checks = _try_rebuild(mart, warehouse.find(mart.source), warehouse)
    apply_deliveries(RAW_RIDES, read_input(spark, data_dir, "ride_updates"), warehouse)
    refresh_checks = _try_rebuild(mart, warehouse.find(mart.source), warehouse)

    passed_runs = [
        run
        for run, checks in enumerate([initial_checks, refresh_checks], 1)
        if all(check.passed for check in checks)
    ]
    # Empty input fails before the key checks run. Default to passed, since empty dimensions would pass them.
    candidate_stats = {dimension.table.name: (0, True) for dimension in mart.dimensions}
    candidate_stats |= {
        c.table_name: (c.row_count, c.passed)
        for c in refresh_checks
        if isinstance(c, UniqueKeyCheck)
    }
    rows = [
        (
            name,
            *candidate_stats.get(name, (None, None)),
            max(passed_runs, default=None),
            published_count,
        )
        for name, published_count in _count_published_rows(mart, warehouse).items()
    ]
    schema = "table_name string, candidate_rows bigint, key_passed boolean, published_run int, published_rows bigint"
    return create_small_df(spark, rows, schema)


def job_expenses_mart_restart(
    spark: SparkSession, data_dir: str, new_year: int = 2022
) -> DataFrame:
    """Summarise the published expense mart tables while a rebuild adding `new_year` is stopped and after it resumes."""
    warehouse = Warehouse.temporary(spark)
    mart = define_expenses_mart()
    raw = read_input(spark, data_dir, mart.source)
    _try_rebuild(mart, raw.filter(F.col("an_referencia") < new_year), warehouse)
    stage_dimensions(mart, raw, warehouse, run_id=str(new_year))
    counts_before_restart = _count_published_rows(mart, warehouse)
    _try_rebuild(mart, raw, Warehouse(spark, warehouse.root), run_id=str(new_year))

    def build_table_summary(table_name: str, amount_col: str | None) -> DataFrame:
        df = warehouse.find(table_name)
        if df is None:
            totals = create_small_df(
                spark, [(None, None)], f"rows bigint, amount {TOTAL}"
            )
        else:
            totals = df.agg(
                F.count("*").alias("rows"),
                total(amount_col or F.lit(None).cast(TOTAL)).alias("amount"),
            )
        return totals.select(
            F.lit(table_name).alias("table_name"),
            F.lit(counts_before_restart[table_name])
            .cast("bigint")
            .alias("rows_while_stopped"),
            F.col("rows").alias("rows_after_restart"),
            F.col("amount").alias("total_after_restart"),
        )

    amount_cols = {
        "dim_expenses": "expense_value",
        "fact_monthly_expenses": "total_expense",
    }
    return union_by_name(
        build_table_summary(table.name, amount_cols.get(table.name))
        for table in mart.tables
    )


def land_ride_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ride archives and return each export's retained snapshot size, digest and unusable archive count."""
    warehouse = Warehouse.temporary(spark)
    land_ride_archives(read_input(spark, data_dir, "ride_archives"), warehouse)
    digests = verified_digests(
        warehouse.read(LANDED_SNAPSHOTS), "file_name", "archive_id"
    )
    unusable_counts = (
        warehouse.read(UNUSABLE_ARCHIVES)
        .groupBy("file_name")
        .agg(F.count("*").alias("unusable_archives"))
    )
    return digests.join(unusable_counts, "file_name", "left").fillna(
        0, ["unusable_archives"]
    )


def land_expense_months(
    spark: SparkSession, data_dir: str, second_run_date: datetime.date = RESTART_DATE
) -> DataFrame:
    """Land expenses in two runs and return the retained item count and valid item cost per organisation and month."""
    warehouse = Warehouse.temporary(spark)
    responses = read_input(spark, data_dir, "expense_pages")
    in_first_batch = to_date("fetched_at") < second_run_date
    for batch in (responses.filter(in_first_batch), responses.filter(~in_first_batch)):
        land_expense_fetches(batch, warehouse)
    items = parse_landed_lines(read_landed_lines(warehouse.snapshot())).withColumn(
        "is_item", F.lit(True)
    )
    fetches = union_by_name([warehouse.read(LANDED_FETCHES), items]).groupBy(*FETCH_KEY)
    return fetches.agg(
        F.count("is_item").alias("landed_items"),
        sum_amount_or_zero(F.when(F.col("reason").isNull(), F.col("va_custo"))).alias(
            "valid_cost"
        ),
    )


def ride_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and reject reason of each ride CSV record that fails schema validation."""
    files = read_input(spark, data_dir, "ride_csv_files")
    return quarantine_invalid_records(
        RIDE_FILES, files, Warehouse.temporary(spark)
    ).drop("record")


def expense_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and reject reason of each expense file record that fails schema validation."""
    files = read_input(spark, data_dir, "expense_files")
    return quarantine_invalid_records(
        EXPENSE_FILES, files, Warehouse.temporary(spark)
    ).drop("record")


def load_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and report whether each file passed the error budget check and how many rows it added."""

    def load_feed(source: FileFeed, input_table: str) -> DataFrame:
        warehouse = Warehouse.temporary(spark)
        load_files(source, read_input(spark, data_dir, input_table), warehouse)
        row_counts = warehouse.read(source.rows).groupBy("file_id").count()
        return (
            warehouse.read(source.ledger.log)
            .join(row_counts, "file_id", "left")
            .select(
                F.lit(source.feed.name).alias("feed"),
                "file_id",
                "valid_records",
                "invalid_records",
                (F.col("status") == LOADED).alias("accepted"),
                F.coalesce("count", F.lit(0)).alias("loaded_rows"),
            )
        )

    tasks = [
        partial(load_feed, RIDE_FILES, "ride_csv_files"),
        partial(load_feed, EXPENSE_FILES, "expense_files"),
    ]
    return union_by_name(run_concurrently(spark, tasks))


def reframe_expense_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the expense files to JSON Lines and return each object with its distinct key count and description."""
    warehouse = Warehouse.temporary(spark)
    write_json_lines(read_input(spark, data_dir, "expense_files"), warehouse)
    detail = F.from_json("json_line", "no_natureza_despesa_deta variant")[
        "no_natureza_despesa_deta"
    ]
    return read_json_lines(warehouse).withColumns(
        {
            "key_count": F.size(F.array_distinct(F.json_object_keys("json_line"))),
            "detail": F.when(
                F.schema_of_variant(detail) == "STRING", detail.cast("string")
            ),
        }
    )


def job_load_reframed_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the expense files to JSON Lines, load them as splittable input and return all valid records."""
    warehouse = Warehouse.temporary(spark)
    write_json_lines(read_input(spark, data_dir, "expense_files"), warehouse)
    mirror_json_lines(
        f"{warehouse.root}/{JSON_LINES.name}",
        warehouse,
        UNLIMITED_ERRORS,
        pattern="part-*",
    )
    return warehouse.read(EXPENSE_FILES.rows).select(*EXPENSE_FILES.feed.columns)


def upsert_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries and return the raw ride table."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_RIDES)
    apply_deliveries(RAW_RIDES, read_input(spark, data_dir, "ride_updates"), warehouse)
    return RAW_RIDES.read(warehouse)


def upsert_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries and return the raw expense table."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_EXPENSES)
    apply_deliveries(
        RAW_EXPENSES, read_input(spark, data_dir, "expense_updates"), warehouse
    )
    return RAW_EXPENSES.read(warehouse)


def scan_expense_months(
    spark: SparkSession,
    data_dir: str,
    start_month: Month = (2021, 11),
    end_month: Month = (2022, 2),
) -> DataFrame:
    """Return the stored expense records from `start_month` to `end_month`."""
    return read_expense_months(
        _create_seeded_warehouse(spark, data_dir, RAW_EXPENSES), start_month, end_month
    )


def ride_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period, row count and total cost for each version of each ride."""
    warehouse = Warehouse.temporary(spark)
    history = read_input(spark, data_dir, "raw_rides")
    deliveries = read_input(spark, data_dir, "ride_updates")
    record_ride_versions(history, deliveries, warehouse)
    versions = warehouse.read(RIDE_VERSIONS).groupBy(
        *RIDES.load_key, "version", "valid_from", "valid_to"
    )
    return versions.agg(
        F.count("*").alias("row_count"), total("valor_corrida").alias("total_cost")
    )


def refresh_monthly_expenses_incremental(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Incrementally refresh the live monthly fact table and return it with each group's previous total."""
    warehouse = _create_seeded_warehouse(spark, data_dir, RAW_EXPENSES)
    build_monthly_expenses(warehouse)
    previous_totals = warehouse.read(LIVE_MONTHLY_EXPENSES).withColumnRenamed(
        "total_expense", "previous_total"
    )
    refresh_monthly_expenses(read_input(spark, data_dir, "expense_updates"), warehouse)
    return lookup(
        warehouse.read(LIVE_MONTHLY_EXPENSES),
        previous_totals,
        [*MONTH_COLUMNS, *LEVEL_COLUMNS],
    )


def _create_seeded_warehouse(
    spark: SparkSession, data_dir: str, raw_table: RawTable
) -> Warehouse:
    """Create a temporary warehouse seeded with the raw table from `data_dir`."""
    warehouse = Warehouse.temporary(spark)
    import_history(
        raw_table, read_input(spark, data_dir, raw_table.table.name), warehouse
    )
    return warehouse


def _try_rebuild(
    mart: Mart, raw: DataFrame | None, warehouse: Warehouse, run_id: str | None = None
) -> list[Check]:
    """Attempt a mart rebuild and return its check results without raising on data quality failures."""
    try:
        return rebuild_mart(mart, raw, warehouse, run_id)
    except DataQualityError as error:
        return error.checks


def _rebuild_and_read_fact(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    _try_rebuild(mart, find_input(spark, data_dir, mart.source), warehouse)
    return warehouse.read(mart.fact)


def _count_published_rows(mart: Mart, warehouse: Warehouse) -> dict[str, int | None]:
    """Return the published row count for each mart table, or None for tables that were never published."""
    snapshot = warehouse.snapshot()
    check_tasks = [
        partial(check_not_empty, table.name, snapshot.find(table.name))
        for table in mart.tables
    ]
    return {
        check.table_name: check.row_count
        for check in run_concurrently(warehouse.spark, check_tasks)
    }
