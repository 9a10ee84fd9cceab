"""Skew-tolerant joins between a large table and an aggregate of it."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.storage.scratch import checkpoint

BROADCAST_ROWS = 500_000
LISTED_IDS = 10_000
# Bloom filter size in 64-bit words. Gives a 5% false positive rate at five million keys.
FILTER_WORDS = 2**19


def is_broadcastable(count: int) -> bool:
    """Return whether a narrow DataFrame with `count` rows is small enough to broadcast."""
    return count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow `df` if it is small, to avoid shuffling the other side of a join.

    This triggers a count unless `count` is given, so `df` should be materialized. Larger inputs use a shuffle join.
    """
    return (
        F.broadcast(df)
        if is_broadcastable(df.count() if count is None else count)
        else df
    )


class IdSet:
    """Filters wide rows by the integers in the single column of `ids`, matching on the column of the same name.

    A small set becomes an IN predicate that is pushed down to skip files and row groups. Larger sets use a join.
    """

    def __init__(self, ids: DataFrame):
        [self._column] = ids.columns
        self._listed = [str(row[0]) for row in ids.take(LISTED_IDS + 1)]
        self._joined = (
            broadcast_if_small(checkpoint(ids))
            if len(self._listed) > LISTED_IDS
            else None
        )

    def __bool__(self) -> bool:
        return bool(self._listed)

    def keep(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(self._filter())
            if self._joined is None
            else df.join(self._joined, self._column, "semi")
        )

    def drop(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(~self._filter())
            if self._joined is None
            else df.join(self._joined, self._column, "anti")
        )

    def _filter(self) -> Column:
        return F.expr(
            f"{self._column} IN ({', '.join(self._listed)})"
            if self._listed
            else "false"
        )


class KeySet:
    """Filters a large table by the rows of `keys`, using a null-safe match on the columns of the same names.

    If `few` is true, the keys are broadcast. Otherwise only rows that pass a Bloom filter are shuffled for the join.
    """

    def __init__(self, keys: DataFrame, few: bool):
        self._keys, self._few = keys, few

    def keep(self, df: DataFrame) -> DataFrame:
        if self._few:
            return lookup(df, F.broadcast(self._keys), self._keys.columns, "left_semi")
        candidates, _ = split_by_bloom_filter(df, self._keys)
        return self._marked(candidates).filter("_found").drop("_found")

    def drop(self, df: DataFrame) -> DataFrame:
        if self._few:
            return lookup(df, F.broadcast(self._keys), self._keys.columns, "left_anti")
        candidates, unmatched = split_by_bloom_filter(df, self._keys)
        return union_by_name(
            [
                unmatched,
                self._marked(candidates).filter("_found IS NULL").drop("_found"),
            ]
        )

    def _marked(self, df: DataFrame) -> DataFrame:
        """Flag matching rows with `_found`.

        Uses an outer join because Spark would push a semi or anti join below the Bloom filter and shuffle every row.
        """
        return lookup(
            df,
            self._keys.distinct().withColumn("_found", F.lit(True)).hint("merge"),
            self._keys.columns,
        )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys` and definite non-matches.

    The keys are broadcast as a fixed-size Bloom filter, so more keys only raise the false positive rate.
    """
    common_schema = union_by_name([df.select(keys.columns), keys]).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    word_index = F.pmod(F.shiftright(key_hash, 24), F.lit(FILTER_WORDS))
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates on `keys` and rows that are definitely unique.

    All rows with equal keys, including nulls, go to the first result. Only key hashes are shuffled, but `df` is scanned
    three times, so it should be materialized.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates, unique_rows = split_by_bloom_filter(hashed, duplicate_hashes)
    return candidates.drop("_hash"), unique_rows.drop("_hash")


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key. Null keys match each other, as they do in `groupBy`.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A plain join
    would prevent this by reusing the partitioning of the aggregate behind `lookup_df`; the null-safe condition forces
    Spark to reshuffle it. A small `lookup_df` is still broadcast as usual.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key occurs in `other`. Null keys match each other."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_semi")


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all `tables` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
