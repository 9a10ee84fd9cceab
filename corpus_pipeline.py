"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Rows with a null `doc_id` or no words are dropped. Each
stage first deduplicates by `doc_id`, keeping the row with the lowest digest. Empty input produces an empty result.
"""

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.documents import deduplicate_by_id, exclude_documents
from spendmart.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from spendmart.llm.near_duplicates import find_near_duplicates
from spendmart.llm.quality import classify_quality
from spendmart.llm.queries import (
    build_packing_layout,
    build_sequence_chunks,
    read_trusted_ids,
)
from spendmart.llm.stages import run_stages
from spendmart.llm.substrings import remove_repeated_passages
from spendmart.operators.joins import broadcast_if_small
from spendmart.session import build_session
from spendmart.storage.scratch import Workspace, checkpoint, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the declared languages and drop documents it cannot confidently classify.

    If no document declares a language, there are no training labels, so only documents with no letters are dropped.
    """
    docs = deduplicate_by_id(docs)
    model = train_language_model(docs)
    if model.languages == (UNDETERMINED,):
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return exclude_documents(
        docs, identify_languages(docs, model).filter("NOT accepted")
    )


def keep_fluent_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with much higher perplexity or repetition than trusted documents in the same language."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, classify_quality(docs, read_trusted_ids(spark, sf_dir)).filter("NOT keep")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity on five-word shingles, keeping the lowest ID in each cluster."""
    docs = deduplicate_by_id(docs)
    clusters = find_near_duplicates(docs, shingle_words=5, similarity=0.8)
    return exclude_documents(docs, clusters.filter("NOT kept OR n_shingles = 0"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence, and recompute `n_chars`."""
    docs_with_struct = deduplicate_by_id(docs).select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    cleaned_docs = remove_repeated_passages(
        docs_with_struct, window=50, carry=["row"]
    ).filter("n_removed < n_words")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_docs.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning chunks of token `ids` with their `sequence_id` and `offset`.

    Any remaining empty text is encoded as a single EOS token. The packing layout only needs lengths, and tokenizing
    twice is cheaper than shuffling the token IDs while computing it.
    """
    docs = deduplicate_by_id(docs)
    layout = broadcast_if_small(checkpoint(build_packing_layout(docs)))
    return layout.join(
        build_sequence_chunks(docs).select("doc_id", "start", "ids"),
        ["doc_id", "start"],
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_fluent_text),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]
# Tables that the stages read in addition to the documents.
SIDE_INPUT_TABLES = ("labels",)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    with Workspace(spark) as workspace:
        results = run_stages(spark, STAGES, sf_dir, workspace.folder, SIDE_INPUT_TABLES)
        return checkpoint(spark.read.parquet(results[-1].path))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, retain each stage's output, and print the output paths and row counts as JSON."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    parser.add_argument(
        "--work",
        help="where to keep each stage's result; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    results = run_stages(
        spark,
        STAGES,
        args.data,
        args.work or new_scratch_path(spark, "stages"),
        SIDE_INPUT_TABLES,
    )
    spark.read.parquet(results[-1].path).write.parquet(args.output)
    print(json.dumps([asdict(result) for result in results], indent=1))


if __name__ == "__main__":
    main()
