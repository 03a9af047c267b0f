"""Quality classifier that rejects high-perplexity documents under a model trained on trusted text."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from telemill.llm.gram_weights import (
    WeightTable,
    answered_totals,
    build_request_blocks,
    build_weight_blocks,
)
from telemill.llm.kneser_ney import UNITS_PER_NAT, LanguageModel, prepare_language_texts
from telemill.llm.presence import build_bloom_filter
from telemill.llm.storing import materialize, materialized_step
from telemill.operators.quantiles import exact_percentile
from telemill.operators.relational import join_lookup, union_all

# An n-gram is hot if it makes up at least this fraction of the training text, so there are at most
# a million hot n-grams per order.
HOT_NGRAM_FRACTION = 1e-6
# Approximate maximum number of cold n-gram weights per shard. Even a small model gets enough
# shards to distribute lookups evenly across tasks.
NGRAMS_PER_SHARD = 1 << 18
MIN_SHARDS = 64


def classify_by_perplexity(
    docs: DataFrame, model: LanguageModel, keep_percent: int = 90
) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `n_words`, `perplexity`, `threshold` and `kept`.

    The threshold is the exact `keep_percent`-th percentile of perplexity over all documents in the
    same language. Documents exactly at the threshold are kept.

    Null and empty texts have null perplexity and are not kept. Documents in a language with no
    training text also have null perplexity, but are kept. A null `lang` is treated as an empty
    string. Long texts are not truncated. IDs are handled by `deduplicate_by_id`, other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < keep_percent <= 100:
        raise ValueError("keep_percent must be between 1 and 100")
    cross_entropy = "if(n_words > 0 AND log_probability < 0, -log_probability DIV (n_words + 1), NULL)"
    scored = compute_log_probabilities(docs, model).withColumn(
        "surprise", expr(cross_entropy)
    )
    histogram = (
        scored.where("surprise IS NOT NULL")
        .groupBy("lang", col("surprise").alias("limit"))
        .agg(count("*").alias("records"))
    )
    thresholds = materialize(
        exact_percentile(histogram, ["lang"], "limit", keep_percent)
    )
    return join_lookup(
        scored, thresholds, ["lang"], spread_by="doc_id", how="left"
    ).selectExpr(
        "doc_id",
        "lang",
        "n_words",
        f"exp(surprise / {UNITS_PER_NAT}) AS perplexity",
        f"exp(limit / {UNITS_PER_NAT}) AS threshold",
        "coalesce(surprise <= limit, n_words > 0) AS kept",
    )


@materialized_step
def compute_log_probabilities(
    docs: DataFrame,
    model: LanguageModel,
    hot_share: float = HOT_NGRAM_FRACTION,
    passes: int = 4,
) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `n_words` and `log_probability` in model units.

    Hot n-grams would skew their shards, so their weights are broadcast and summed map-side. Other
    n-grams that pass the model's Bloom filter are shuffled to its shards and joined there. Each of
    the `passes` scores a fraction of the documents and needs only that fraction of the disk space.
    """
    if hot_share <= 0 or passes < 1:
        raise ValueError("hot_share and passes must be positive")
    spark = docs.sparkSession
    is_hot = col("seen") >= model.tokens * hot_share
    hot_weights = model.weights.where(is_hot).select("gram", "weight").toArrow()
    hot_weights = spark.sparkContext.broadcast(
        WeightTable(*(column.to_numpy() for column in hot_weights.columns))
    )
    cold_weights = model.weights.where(~is_hot).select("gram", "weight")
    bloom_filter = build_bloom_filter(cold_weights.select("gram"))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        MIN_SHARDS, n_partitions, ceil(cold_weights.count() / NGRAMS_PER_SHARD)
    )
    weight_blocks = materialize(build_weight_blocks(cold_weights, n_shards))

    texts = prepare_language_texts(docs)
    assigned_pass = pmod(xxhash64("doc_id"), lit(passes))
    totals = []
    for pass_idx in range(passes):
        requests = build_request_blocks(
            texts.where(assigned_pass == pass_idx),
            model.order,
            hot_weights,
            bloom_filter,
            n_shards,
        )
        totals.append(materialize(answered_totals(requests, weight_blocks)))
    return texts.select("doc_id", "lang").join(union_all(totals), "doc_id")
