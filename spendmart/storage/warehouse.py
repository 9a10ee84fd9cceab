"""A file-based warehouse with atomic multi-table commits.

Spark cannot safely overwrite files that it is reading, nor replace several tables atomically. Every write therefore
goes to a new folder, and a small JSON manifest, written last, lists the folders that make up each table:

    root/raw_expenses/write=1673200000-1f3c.../year=2022/month=11/part-....parquet
    root/_manifests/0000000007.json

If a job fails, the previous manifest remains current. Nothing is ever overwritten or deleted.
"""

import json
import re
import time
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spendmart.session import create_small_df
from spendmart.storage.filesystem import FileSystem
from spendmart.storage.scratch import new_scratch_path

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# By default, Spark truncates JSON timestamps to milliseconds.
EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Snappy cannot compress hashed IDs, which make up most of a dimension table. Zstandard halves their size.
FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}, "json": EXACT_JSON}
# Files smaller than one Spark reader batch cost more to open than to read.
MIN_ROWS_PER_FILE = 4096
# Write tasks sort by partition, and rows take ten times their on-disk size in memory. Larger splits would spill.
SORT_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

Partition = tuple[int | None, ...]


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent job has committed a change to one of the same tables or marks."""


def month_partitioning(year_col: str, month_col: str) -> dict[str, str]:
    """Build a year/month partition spec. Out-of-range values map to null to bound the number of partitions."""
    return {
        "year": f"if({year_col} BETWEEN 1900 AND 2199, {year_col}, NULL)",
        "month": f"if({month_col} BETWEEN 1 AND 13, {month_col}, NULL)",
    }


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and storage layout.

    `partitioning` maps each partition column to an integer SQL expression over the written rows. Partition columns are
    calendar periods, so the number of partitions stays small regardless of row count.
    """

    name: str
    columns: str
    partitioning: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def partition_sources(self) -> set[str]:
        """The source columns referenced by the partition expressions."""
        return set(re.findall(r"\w+", " ".join(self.partitioning.values()))) & set(
            self.schema.names
        )

    def partition_column(self) -> Column:
        """Return each row's partition values as an array column."""
        return F.array(*map(F.expr, self.partitioning.values()))

    def with_levels(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.partitioning.items()}
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` into a few well-sized files per partition, splitting skewed partitions across tasks."""
        return self.rebalanced(self.with_levels(df))

    def is_clustered(self, df: DataFrame) -> bool:
        """Check whether `df` would produce large enough files without a shuffle. Reads only `partition_sources`."""
        keys_df = df.select(
            F.spark_partition_id().alias("task"),
            self.partition_column().alias("partition"),
        )
        return (
            keys_df.groupBy(keys_df.columns).count().agg(F.avg("count")).first()[0] or 0
        ) >= MIN_ROWS_PER_FILE

    def rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partitioning) if self.partitioning else df

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions that the rows of `df` belong to."""
        return {
            tuple(row)
            for row in df.selectExpr(*self.partitioning.values()).distinct().collect()
        }

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        literals = [
            F.lit(list(partition)).cast("array<bigint>") for partition in partitions
        ]
        return self.partition_column().cast("array<bigint>").isin(literals)


class Snapshot:
    """A view of the warehouse at one manifest version, isolated from later commits.

    `marks` holds progress markers, such as a stream's last batch ID, that are committed atomically with the tables.
    """

    def __init__(self, warehouse: "Warehouse", manifest: dict):
        self.spark = warehouse.spark
        self.version: int = manifest["version"]
        self.marks: dict = manifest["marks"]
        self._warehouse = warehouse
        self._tables: dict[str, dict] = manifest["tables"]

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> Table:
        return Table(**self._tables[name]["table"])

    def find(self, name: str) -> DataFrame | None:
        """Read a table by name, or return None if it does not exist."""
        return self.read(self.table(name)) if name in self._tables else None

    def folders(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """List the table's data folders, optionally limited to `partitions`."""
        folders = self._tables.get(table.name, {}).get("folders", [])
        return [
            folder
            for folder in folders
            if partitions is None or _parse_partition_path(folder) in partitions
        ]

    def partitions(self, table: Table) -> set[Partition]:
        return set(map(_parse_partition_path, self.folders(table)))

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to `partitions`. The result is empty if it was never written."""
        return self.read_folders(table, self.folders(table, partitions))

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], table.columns)
        location = self._location(table)
        reader = (
            self.spark.read.format(table.format)
            .schema(table.columns)
            .options(basePath=location, **EXACT_JSON)
        )
        return reader.load([f"{location}/{folder}" for folder in folders]).to(
            table.schema
        )

    def _location(self, table: Table) -> str:
        return f"{self._warehouse.root}/{table.name}"


class Transaction(Snapshot):
    """A set of changes that are committed atomically. Reads see the transaction's own writes."""

    def write(
        self, table: Table, df: DataFrame, *, clustered: bool = False
    ) -> list[str]:
        """Write `df` to new folders and return their paths, without adding them to the table.

        Set `clustered` to skip the shuffle when `df` is already distributed so as to avoid small files.
        """
        location = self._location(table)
        write_dir = f"write={int(time.time())}-{uuid.uuid4().hex}"
        schema = table.schema
        partition_fields = [
            StructField(name, LongType())
            for name in table.partitioning
            if name not in schema.names
        ]
        df = table.with_levels(df).selectExpr(
            *schema.names, *(f.name for f in partition_fields)
        )
        df = df.to(StructType([*schema, *partition_fields]))
        writer = (df if clustered else table.rebalanced(df)).write.options(
            **FORMAT_OPTIONS.get(table.format, {})
        )
        writer.format(table.format).partitionBy(*table.partitioning).save(
            f"{location}/{write_dir}"
        )
        return self._warehouse.files.glob(location, _partition_glob(write_dir, table))

    def publish(self, table: Table, folders: Collection[str]) -> None:
        """Set the table's manifest entry to exactly these folders."""
        self._tables[table.name] = {"table": asdict(table), "folders": sorted(folders)}

    def reset(self, table: Table) -> None:
        """Drop the table and recreate it empty."""
        self.publish(table, [])

    def replace(self, table: Table, df: DataFrame, *, clustered: bool = False) -> None:
        self.publish(table, self.write(table, df, clustered=clustered))

    def append(
        self, table: Table, df: DataFrame, *, clustered: bool = False
    ) -> DataFrame:
        """Append `df` to the table and return the new rows, read back from storage."""
        new_folders = self.write(table, df, clustered=clustered)
        self.publish(table, self.folders(table) + new_folders)
        return self.read_folders(table, new_folders)

    def replace_partitions(
        self,
        table: Table,
        partitions: Collection[Partition],
        df: DataFrame,
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite `partitions` with `df`, dropping any that end up empty. Other partitions are preserved."""
        retained_folders = set(self.folders(table)) - set(
            self.folders(table, partitions)
        )
        self.publish(
            table, retained_folders.union(self.write(table, df, clustered=clustered))
        )


class Warehouse:
    """A collection of versioned tables under `root`, on any Hadoop-compatible filesystem.

    Jobs that write different tables may run concurrently, provided that renames are atomic and never overwrite, as on
    HDFS. On other filesystems, use a separate warehouse for each concurrent job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._manifests = f"{self.root}/_manifests"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the scratch root."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit."""
        return Snapshot(self, self._manifest(version))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def find(self, name: str) -> DataFrame | None:
        return self.snapshot().find(name)

    def unused_folders(
        self, keep_versions: int = 7, min_age: timedelta = timedelta(days=7)
    ) -> list[str]:
        """List folders not referenced by the latest `keep_versions` versions, for a retention policy to remove.

        Excludes folders referenced by a mark, and those newer than `min_age`, which may belong to a running job.
        """
        latest = self.snapshot()
        cutoff = time.time() - min_age.total_seconds()
        oldest_version = max(latest.version - keep_versions + 1, 1)
        retained_snapshots = [
            *map(self.snapshot, range(oldest_version, latest.version)),
            latest,
        ]
        unused, marks_json = [], json.dumps(latest.marks)
        for table in map(latest.table, latest.table_names):
            referenced = {
                folder
                for snapshot in retained_snapshots
                for folder in snapshot.folders(table)
            }
            for folder in self.files.glob(
                f"{self.root}/{table.name}", _partition_glob("write=*", table)
            ):
                written_at = int(folder.removeprefix("write=").partition("-")[0])
                if (
                    written_at <= cutoff
                    and folder not in referenced
                    and folder not in marks_json
                ):
                    unused.append(f"{self.root}/{table.name}/{folder}")
        return unused

    def compact(self, name: str) -> None:
        """Rewrite a table to merge the small files left by repeated appends."""
        with self.transaction() as transaction:
            transaction.replace(transaction.table(name), transaction.find(name))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or is discarded if the block raises."""
        base = self._manifest()
        updated = deepcopy(base)
        yield Transaction(self, updated)
        if updated != base:
            self._commit(base, updated)

    def _manifest(self, version: int | None = None) -> dict:
        version = self._latest_version() if version is None else version
        if version == 0:
            return {"version": 0, "marks": {}, "tables": {}}
        return json.loads(self.files.read_text(self._manifest_path(version)))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self._manifests}/{version:010d}.json"

    def _commit(self, base: dict, updated: dict) -> None:
        """Commit the changes as the next version, retrying if a concurrent job commits that version first."""
        while True:
            manifest = _rebase_manifest(base, updated, onto=self._manifest())
            draft_path = f"{self._manifests}/{uuid.uuid4().hex}.draft"
            self.files.create_text(draft_path, json.dumps(manifest, indent=1))
            with suppress(FileExistsError):
                return self.files.rename(
                    draft_path, self._manifest_path(manifest["version"])
                )


def _rebase_manifest(base: dict, updated: dict, onto: dict) -> dict:
    """Build the next manifest by applying the table and mark changes between `base` and `updated` to `onto`."""
    manifest = {"version": onto["version"] + 1}
    for key in ("marks", "tables"):
        modified = {
            name
            for name in base[key] | updated[key]
            if base[key].get(name) != updated[key].get(name)
        }
        if conflicts := sorted(
            name for name in modified if base[key].get(name) != onto[key].get(name)
        ):
            raise ConcurrentWriteError(
                f"{', '.join(conflicts)} changed while this job ran; run it again"
            )
        retained = {
            name: entry for name, entry in onto[key].items() if name not in modified
        }
        manifest[key] = retained | {
            name: entry for name, entry in updated[key].items() if name in modified
        }
    return manifest


def _partition_glob(write_dir: str, table: Table) -> str:
    return "/".join([write_dir, *(f"{name}=*" for name in table.partitioning)])


def _parse_partition_path(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return tuple(None if value == NULL_PARTITION else int(value) for value in values)
