"""Keyed upsert: incoming rows replace existing rows with the same key."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.numbers import sum_or_zero
from spendmart.operators.joins import (
    KeySet,
    lookup,
    split_by_bloom_filter,
    union_by_name,
)
from spendmart.session import lent_settings
from spendmart.storage.scratch import checkpoint
from spendmart.storage.warehouse import (
    SORT_SPLIT_SETTINGS,
    Partition,
    Table,
    Transaction,
)

# Broadcast overhead per key in bytes, on top of the key's text: the version and the row layout.
KEY_OVERHEAD = 96

RANK_COLUMNS = ("_rank", "_own_load")


@dataclass(frozen=True)
class Upsert:
    """Merges loads into existing rows, as if the loads were applied sequentially in `version` order.

    Each key retains all rows of its latest version, including duplicates. Any number of loads therefore takes one pass,
    and a late-arriving load never overwrites a newer one. Existing rows may have a null version, which counts as the
    oldest. A key containing a null never matches across loads, so such rows accumulate.

    A redelivered load replaces its earlier copy. With `partial`, a load may instead arrive in several parts, and rows
    with the same version are appended.

    The size of the incoming keys is estimated first, then that of the keys with conflicting rows. Either set is
    broadcast if it fits in `broadcast_limit` bytes, which avoids shuffling existing rows. Above the limit, only the
    existing rows that pass a Bloom filter on those keys are shuffled.
    """

    keys: Sequence[str]
    version: Sequence[str]
    partial: bool = False
    broadcast_limit: int = 64 * 2**20

    def merge(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the result of upserting all loads in `incoming` into `existing`."""
        existing = self._ranked(existing)
        incoming = self._ranked(incoming, is_new=True)
        broadcast_keys = (
            incoming.agg(sum_or_zero(self._key_bytes())).first()[0]
            <= self.broadcast_limit
        )
        return union_by_name(self._merged(existing, incoming, broadcast_keys))

    def apply(
        self,
        transaction: Transaction,
        table: Table,
        incoming: DataFrame,
        search_partitions: Collection[Partition] | None = None,
    ) -> set[Partition]:
        """Merge into a partitioned table, and return the partitions that may have changed.

        Only partitions that can contain an incoming key are rewritten; new rows are appended to the others. If the key
        does not determine the partition, they are found by scanning the whole table, or only `search_partitions` if given.
        """
        incoming = self._ranked(incoming, is_new=True)
        key_bytes, incoming_partitions = incoming.agg(
            F.sum(self._key_bytes()), F.collect_set(table.partition_column())
        ).first()
        if not incoming_partitions:
            return set()
        broadcast_keys = key_bytes <= self.broadcast_limit
        incoming_partitions = set(map(tuple, incoming_partitions))
        if table.partition_sources <= set(self.keys):
            partitions_to_rewrite = incoming_partitions
        elif transaction.folders(table, search_partitions):
            existing = self._ranked(transaction.read(table, search_partitions))
            partitions_to_rewrite = table.partitions_of(
                self._rivals(existing, incoming, broadcast_keys)
            )
        else:
            partitions_to_rewrite = set()

        passthrough, unclustered = self._merged(
            self._ranked(transaction.read(table, partitions_to_rewrite)),
            incoming,
            broadcast_keys,
        )
        with lent_settings(transaction.spark, SORT_SPLIT_SETTINGS):
            transaction.replace_partitions(
                table,
                partitions_to_rewrite,
                union_by_name([passthrough, table.clustered(unclustered)]),
                clustered=True,
            )
        return partitions_to_rewrite | incoming_partitions

    @property
    def _group(self) -> list[str]:
        """The columns that make up the merge key."""
        return [*self.keys, "_own_load"]

    def _ranked(self, df: DataFrame, is_new: bool = False) -> DataFrame:
        """Add the `RANK_COLUMNS`."""
        version = ", ".join(self.version)
        has_null = " OR ".join(f"{key} IS NULL" for key in self.keys)
        return df.selectExpr(
            "*",
            f"struct({version}, {is_new and not self.partial} AS wins_ties) AS _rank",
            f"CASE WHEN {has_null} THEN string(struct({version})) END AS _own_load",
        )

    def _merged(
        self, existing: DataFrame, incoming: DataFrame, broadcast_keys: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the merged rows in two parts: existing rows retained without a shuffle, and all others."""
        latest_ranks, is_broadcast = self._winners(existing, incoming, broadcast_keys)
        if is_broadcast:
            return self._survivors(existing, latest_ranks), self._survivors(
                incoming, latest_ranks
            )
        candidates, unmatched = split_by_bloom_filter(
            existing, latest_ranks.select(*self._group)
        )
        return unmatched.drop(*RANK_COLUMNS), self._survivors(
            union_by_name([candidates, incoming]), latest_ranks
        )

    def _rivals(
        self, existing: DataFrame, incoming: DataFrame, broadcast_keys: bool
    ) -> DataFrame:
        """Return the existing rows that match an incoming key."""
        return KeySet(incoming.select(*self._group), broadcast_keys).keep(existing)

    def _winners(
        self, existing: DataFrame, incoming: DataFrame, broadcast_keys: bool
    ) -> tuple[DataFrame, bool]:
        """Return the latest rank of each incoming key that has superseded rows, and whether the result is broadcast."""
        grouped = union_by_name(
            [self._rivals(existing, incoming, broadcast_keys), incoming]
        ).groupBy(*self._group)
        ranks = grouped.agg(
            F.max("_rank").alias("_newest"), F.min("_rank").alias("_oldest")
        )
        latest_ranks = ranks.filter("_oldest < _newest").drop("_oldest")
        if not broadcast_keys:
            latest_ranks = checkpoint(latest_ranks)
            if (
                latest_ranks.agg(sum_or_zero(self._key_bytes())).first()[0]
                > self.broadcast_limit
            ):
                return latest_ranks.hint("merge"), False
        return F.broadcast(latest_ranks), True

    def _key_bytes(self) -> Column:
        """Estimate the broadcast size of one row's key in bytes."""
        return F.octet_length(F.concat_ws("", *self.keys)) + KEY_OVERHEAD

    def _survivors(self, df: DataFrame, latest_ranks: DataFrame) -> DataFrame:
        joined = lookup(df, latest_ranks, self._group)
        return joined.filter("_newest IS NULL OR _rank = _newest").drop(
            *RANK_COLUMNS, "_newest"
        )
