"""Quality filter: reject documents whose perplexity under a model of trusted text is too high for their language.

A text that repeats a few common words has low perplexity under a static model. It is detected by how far its perplexity
drops once the model adapts to it, so this repetition score is also compared with trusted text in the same language.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.llm.blocks import clean_text, scratch
from spendmart.llm.kneser_ney import compute_perplexities, train_ngram_model
from spendmart.operators.joins import broadcast_if_small
from spendmart.storage.scratch import checkpoint

# One in this many trusted documents is held out of training, to measure how the model scores unseen good text.
HOLDOUT_INTERVAL = 5
# Quantiles come from a log-scale histogram of each metric, so they are rounded up by at most 0.1%.
BINS_PER_UNIT = 1000
QUALITY_METRICS = ("perplexity", "repetition")


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    order: int = 2,
    quantile: float = 0.99,
    tolerance: float = 1.25,
    repetition_tolerance: float = 2.0,
    min_held_out: int = 20,
    waves: int = 4,
) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `n_words`, `perplexity`, per-language `threshold`, `keep` flag,
    `repetition` and `repetition_threshold`. A document is kept if it exceeds neither threshold.

    The model is trained on the documents whose `doc_id` is in `trusted_ids`, except for a fifth held out by text hash.
    A language's threshold is `tolerance` times the `quantile` of its held-out perplexities. This bounds the loss of
    good text regardless of how much of the corpus is low quality. A language (including null) with fewer than
    `min_held_out` held-out documents falls back to the highest threshold of any language. The repetition threshold is
    computed the same way; the default `repetition_tolerance` keeps text that repeats itself once, which is better
    deduplicated than dropped. See `kneser_ney` for `repetition`, `order` and `waves`.

    Thresholds are inclusive. With no held-out documents, the thresholds are null and reject nothing.
    Null and empty texts are always rejected. Rows with a duplicate id each get a result, using the minimum `lang` for
    that id. Rows with a null id are dropped.
    """
    with scratch(documents.sparkSession) as workspace:
        staged_ids_df = broadcast_if_small(
            workspace.stage(trusted_ids.select("doc_id"))
        )
        trusted_df = documents.select("doc_id", "text").join(
            staged_ids_df, "doc_id", "left_semi"
        )
        is_held_out = F.pmod(F.xxhash64(clean_text()), F.lit(HOLDOUT_INTERVAL)) == 0
        model = train_ngram_model(trusted_df.filter(~is_held_out), order)

        metadata_df = documents.select(
            "doc_id", F.col("lang").cast("string"), F.lit(False).alias("held_out")
        )
        metadata_df = metadata_df.unionByName(
            trusted_df.select("doc_id", is_held_out.alias("held_out")),
            allowMissingColumns=True,
        )
        metadata_df = metadata_df.groupBy("doc_id").agg(
            F.min("lang").alias("lang"), F.bool_or("held_out").alias("held_out")
        )
        scored_df = workspace.stage(
            compute_perplexities(documents, model, waves).join(metadata_df, "doc_id")
        )

        quantiles_df = workspace.stage(
            _compute_language_quantiles(
                scored_df.filter("held_out AND n_words > 0"), quantile
            )
        )
        max_quantiles = quantiles_df.select(
            *(F.max(f"usual.{metric}").alias(metric) for metric in QUALITY_METRICS)
        ).first()
        baselines = {
            metric: F.coalesce(f"usual.{metric}", F.lit(max_quantiles[metric]))
            for metric in QUALITY_METRICS
        }
        thresholds = {
            "threshold": tolerance * baselines["perplexity"],
            "repetition_threshold": repetition_tolerance * baselines["repetition"],
        }
        eligible_quantiles_df = broadcast_if_small(
            quantiles_df.filter(F.col("documents") >= min_held_out)
        )
        with_thresholds_df = scored_df.join(
            eligible_quantiles_df, "lang", "left"
        ).withColumns(thresholds)
        keep_expr = "n_words > 0 AND coalesce(perplexity <= threshold AND repetition <= repetition_threshold, true) AS keep"
        columns = (
            "doc_id",
            "lang",
            "n_words",
            "perplexity",
            "threshold",
            keep_expr,
            "repetition",
            "repetition_threshold",
        )
        return checkpoint(with_thresholds_df.selectExpr(*columns))


def _compute_language_quantiles(scored_df: DataFrame, quantile: float) -> DataFrame:
    """Return, per `lang`, the number of `documents` and a `usual` struct with the given `quantile` of each metric."""

    def binned_quantile(metric: str) -> Column:
        # A percentile keeps one count per distinct value, so binning bounds its state however large a language is.
        percentile = f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY ceil(ln({metric}) * {BINS_PER_UNIT}))"
        return F.exp(F.expr(percentile) / BINS_PER_UNIT).alias(metric)

    return scored_df.groupBy("lang").agg(
        F.count("*").alias("documents"),
        F.struct(*map(binned_quantile, QUALITY_METRICS)).alias("usual"),
    )
