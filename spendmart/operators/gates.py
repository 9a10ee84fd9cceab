"""Data quality checks that fail a job before it publishes any output."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.numbers import sum_or_zero
from spendmart.operators.joins import KeySet, is_broadcastable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NotEmptyCheck:
    table_name: str
    table_exists: bool
    row_count: int | None
    passed: bool


@dataclass(frozen=True)
class UniqueKeyCheck:
    table_name: str
    column: str
    row_count: int
    distinct_keys: int
    null_keys: int
    passed: bool


Check = NotEmptyCheck | UniqueKeyCheck


class DataQualityError(ValueError):
    """Raised when a data quality check fails. `checks` holds all results evaluated together, including passes.

    `report` is what the job would have returned, and defaults to the check results.
    """

    def __init__(self, checks: Sequence[Check], report: object = None):
        super().__init__("; ".join(str(check) for check in checks if not check.passed))
        self.checks = list(checks)
        self.report = report or self.checks


def check_not_empty(table_name: str, table: DataFrame | None) -> NotEmptyCheck:
    """Check that the table exists and has at least one row. Pass None for a missing table."""
    row_count = None if table is None else table.count()
    return NotEmptyCheck(
        table_name, table is not None, row_count, passed=bool(row_count)
    )


def check_unique_key(
    table_name: str, table: DataFrame, column: str = "id"
) -> UniqueKeyCheck:
    """Check that `column` is a unique key, using exact counts. Any null key fails; an empty table passes.

    Groups by an 8-byte hash of the key to reduce shuffle size. Different hashes imply different keys, so full key
    values are compared only when they share a hash.
    """
    hashed = table.select(F.col(column).alias("key")).selectExpr(
        "key", "nvl2(key, xxhash64(key), NULL) AS hash"
    )
    hash_counts = hashed.groupBy("hash").count()
    is_duplicate = F.col("hash").isNotNull() & (F.col("count") > 1)
    row_count, non_null_count, distinct_count, duplicate_hash_count = hash_counts.agg(
        sum_or_zero("count"),
        sum_or_zero(F.expr("nvl2(hash, count, 0)")),
        F.count("hash"),
        F.count_if(is_duplicate),
    ).first()
    if duplicate_hash_count:
        candidates = KeySet(
            hash_counts.filter(is_duplicate).select("hash"),
            is_broadcastable(duplicate_hash_count),
        ).keep(hashed)
        distinct_count += (
            candidates.select("key").distinct().count() - duplicate_hash_count
        )
    return UniqueKeyCheck(
        table_name,
        column,
        row_count,
        distinct_count,
        null_keys=row_count - non_null_count,
        passed=row_count == distinct_count,
    )


def enforce_checks(*checks: Check) -> None:
    """Log every check result and raise `DataQualityError` if any failed."""
    for check in checks:
        log.log(logging.INFO if check.passed else logging.WARNING, "%s", check)
    if not all(check.passed for check in checks):
        raise DataQualityError(checks)
