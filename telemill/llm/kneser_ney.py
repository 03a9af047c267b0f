"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one per language.

The counts and the model are ordinary partitioned tables. The model is stored in additive form:
a text's log probability is the sum of the weights of its n-grams of every order, and n-grams
missing from the model have zero weight. Scoring is therefore an inner join followed by a sum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when, xxhash64

from telemill.llm.corpus import select_utf8_texts
from telemill.llm.gram_counts import count_ngrams
from telemill.llm.storing import materialize, materialized_step
from telemill.operators.relational import join_lookup, union_all

# Weights are integers in millionths of a nat, so their sums do not depend on row order.
UNITS_PER_NAT = 1_000_000
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `weights` holds each n-gram's key (`gram`), `weight` and frequency (`seen`).

    `tokens` is the number of words and end-of-text tokens in the training corpus.
    """

    order: int
    tokens: int
    weights: DataFrame


def prepare_language_texts(docs: DataFrame) -> DataFrame:
    """Return `select_utf8_texts` plus `lang` (an empty string if null) and its hash, `language`."""
    lang = coalesce("lang", lit(""))
    return select_utf8_texts(docs, lang.alias("lang"), xxhash64(lang).alias("language"))


def train_language_model(
    trusted_docs: DataFrame, order: int = 3, min_count: int = 3, passes: int = 6
) -> LanguageModel:
    """Train a model by counting every n-gram in `trusted_docs` and smoothing the counts.

    Every word is its own token, so the model grows with the corpus. N-grams seen fewer than
    `min_count` times contribute to all statistics but are then pruned, and their entire mass goes
    to lower orders. A training text therefore gains nothing from its own singleton n-grams.
    More `passes` reduce peak disk usage without changing the model. Null text is treated as empty.
    """
    if min(order, min_count, passes) < 1:
        raise ValueError("order, min_count and passes must be positive")
    weights = _weights(prepare_language_texts(trusted_docs), order, min_count, passes)
    num_tokens = weights.where("is_empty").agg(F.sum("seen")).first()[0] or 0
    return LanguageModel(order, num_tokens, weights.drop("is_empty"))


@materialized_step
def _weights(texts: DataFrame, order: int, min_count: int, passes: int) -> DataFrame:
    """Weight each n-gram by its log gain over backing off, plus its backoff weight as a context."""
    counts = _apply_discounts(count_ngrams(texts, order, min_count, passes))
    contexts = materialize(_compute_context_backoffs(counts))
    context_totals = contexts.select("context", "total", "backoff")
    frequent_ngrams = counts.where("gram IS NOT NULL").drop("total")
    frequent_ngrams = materialize(
        join_lookup(
            frequent_ngrams, context_totals, ["context"], spread_by="gram"
        ).selectExpr(
            "length",
            "gram",
            "suffix",
            "seen",
            "float(kept / total) AS own",
            "float(backoff)",
        )
    )
    lower_order_probs = contexts.where("is_empty").selectExpr(
        "context AS suffix", "uniform AS shorter"
    )
    log_backoff_sql = "ln(if(is_empty, backoff * uniform, backoff)) AS nats"
    terms = [
        contexts.selectExpr("context AS gram", "seen", "is_empty", log_backoff_sql)
    ]
    for length in range(1, order + 1):
        # Both sides are plain scans, so adaptive query execution can split skewed suffix partitions.
        ngrams = frequent_ngrams.where(col("length") == length).join(
            lower_order_probs, "suffix"
        )
        ngrams = materialize(
            ngrams.selectExpr(
                "gram",
                "seen",
                "float(own + backoff * shorter) AS probability",
                "float(log1p(own / backoff / shorter)) AS nats",
            )
        )
        lower_order_probs = ngrams.selectExpr(
            "gram AS suffix", "probability AS shorter"
        )
        terms.append(ngrams.selectExpr("gram", "seen", "false AS is_empty", "nats"))
    weight = F.round(F.sum("nats") * UNITS_PER_NAT).cast("long").alias("weight")
    max_exprs = (F.max(name).alias(name) for name in ("seen", "is_empty"))
    return union_all(terms).groupBy("gram").agg(weight, *max_exprs)


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted count as `kept`, estimating discounts per language and order."""
    group_cols = ["language", "length"]
    counts_of_counts = [
        expr(f"sum(if(count = {k}, grams, 0)) AS n{k}") for k in range(1, 5)
    ]
    estimates_sql = ", ".join(
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in range(1, 4)
    )
    is_valid_sql = "size(filter(discounts, (discount, at) -> discount > 0 AND discount < at + 1)) = 3"
    fallback = lit(FALLBACK_DISCOUNTS)
    discounts = (
        counts.groupBy(group_cols)
        .agg(*counts_of_counts)
        .selectExpr(*group_cols, f"array({estimates_sql}) AS discounts")
        .withColumn(
            "discounts", when(expr(is_valid_sql), col("discounts")).otherwise(fallback)
        )
    )
    discounted_count = expr(
        "if(gram IS NULL, 0, count - discounts[int(least(count, 3)) - 1])"
    )
    return join_lookup(
        counts, materialize(discounts), group_cols, "context"
    ).withColumn("kept", discounted_count)


def _compute_context_backoffs(counts: DataFrame) -> DataFrame:
    """Compute each context's `total` count and the `backoff` fraction reserved for lower orders.

    The empty context backs off to a `uniform` distribution over the vocabulary plus one unknown word.
    """
    sum_exprs = (F.sum(name).alias(name) for name in ("total", "kept", "seen", "grams"))
    return (
        counts.groupBy("context")
        .agg(bool_or(col("length") == 1).alias("is_empty"), *sum_exprs)
        .where("kept > 0 OR is_empty")
        .withColumns(
            {"backoff": expr("1 - kept / total"), "uniform": expr("1 / (grams + 1)")}
        )
        .drop("kept", "grams")
    )
