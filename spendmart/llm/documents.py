"""Filter and deduplicate documents by ID, preserving all of their columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.joins import broadcast_if_small
from spendmart.storage.scratch import checkpoint


def exclude_documents(documents_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `rejected_df`. A small ID set is broadcast to avoid shuffling the texts."""
    rejected_ids_df = broadcast_if_small(checkpoint(rejected_df.select("doc_id")))
    return (
        _wrap_rows_in_struct(documents_df)
        .join(rejected_ids_df, "doc_id", "left_anti")
        .select("row.*")
    )


def deduplicate_by_id(documents_df: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping the row with the smallest hash.

    Only IDs are shuffled to find duplicates; full rows are then shuffled only for the duplicate IDs.
    """
    wrapped_df = _wrap_rows_in_struct(documents_df).filter("doc_id IS NOT NULL")
    duplicate_ids_df = checkpoint(
        wrapped_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not (duplicate_count := duplicate_ids_df.count()):
        return wrapped_df.select("row.*")
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df, duplicate_count)
    duplicate_groups = wrapped_df.join(duplicate_ids_df, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduplicated_df = duplicate_groups.agg(
        F.min_by("row", F.sha2(F.to_json("row"), 256)).alias("row")
    )
    return (
        wrapped_df.join(duplicate_ids_df, "doc_id", "left_anti")
        .union(deduplicated_df)
        .select("row.*")
    )


def _wrap_rows_in_struct(documents_df: DataFrame) -> DataFrame:
    return documents_df.select("doc_id", F.struct("*").alias("row"))
