"""Mix sources to target weights using hierarchical token budgets.

The budget is allocated top-down by domain, language and source. Any budget beyond a node's capacity
is redistributed to its siblings, and to other branches only once those are exhausted. Each leaf
then samples its documents in a seeded order per epoch until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from telemill.functions import lookup
from telemill.llm.corpus import deduplicate_by_id, text_or_empty
from telemill.llm.storing import materialize, materialized_step
from telemill.llm.words import split_on_whitespace
from telemill.operators.relational import join_lookup
from telemill.runtime.sizing import broadcast_if_small

LEAF_COLUMNS = ["domain", "lang", "source"]
ANY = "*"

_MAX_DRAW = 2**63 - 1


@dataclass(frozen=True)
class Mixture:
    """Configuration for a training data mixture.

    `weights` maps paths such as `("web",)`, `("web", "en")` or `(ANY, ANY, "wiki")` to a node's
    weight relative to its siblings. The first matching path applies, unmatched nodes default to 1,
    and a weight of zero excludes a branch. `domains` maps sources to domains. The budget is
    `total_tokens` if set, otherwise `corpus_share` times the corpus token count. Each document is
    sampled at most `max_epochs` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if min([self.total_tokens or 0, self.corpus_share, *self.weights.values()]) < 0:
            raise ValueError("weights and budgets must not be negative")
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be positive")

    def domain(self, source: Column) -> Column:
        default = lit(self.default_domain)
        return (
            coalesce(lookup(self.domains, source), default) if self.domains else default
        )

    def weight(self, depth: int) -> Column:
        """Return the weight of each row's node at `depth`, where domains are at depth 1."""
        weight = lit(1.0)
        for path, value in reversed(list(self.weights.items())):
            if len(path) == depth:
                conditions = [
                    col(level) == name
                    for level, name in zip(LEAF_COLUMNS, path)
                    if name != ANY
                ]
                weight = when(
                    reduce(and_, conditions, lit(True)), float(value)
                ).otherwise(weight)
        return weight


@materialized_step
def select_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sample: `doc_id`, the leaf columns, zero-based `epoch` and `n_tokens`.

    `tokens` is the document length, by default the word count from `split_on_whitespace`. Within
    each leaf and epoch, documents are ordered by the sampling hash `draw`, then by ID. `tokens_used`
    is less than `n_tokens` only for a leaf's last document, and sums to exactly `leaf_budget`.

    A null `lang` or `source` is treated as an empty string. Documents without tokens, such as those
    with null text, are never selected. IDs are handled by `deduplicate_by_id`, other columns are
    ignored, and empty input returns no rows. If the corpus cannot fill the budget, all eligible
    documents are selected `max_epochs` times.
    """
    tokens = size(split_on_whitespace(text_or_empty())) if tokens is None else tokens
    lang, source = (coalesce(name, lit("")).alias(name) for name in ("lang", "source"))
    n_tokens = tokens.cast("long").alias("n_tokens")
    doc_sizes = materialize(
        deduplicate_by_id(docs).select("doc_id", lang, source, n_tokens)
    )
    doc_sizes = doc_sizes.where("n_tokens > 0").withColumn(
        "domain", mixture.domain(col("source"))
    )
    leaves = doc_sizes.groupBy(*LEAF_COLUMNS).agg(
        F.sum("n_tokens").alias("tokens"), count("*").alias("docs")
    )
    plan = materialize(allocate_budgets(materialize(leaves), mixture)).selectExpr(
        *LEAF_COLUMNS,
        "budget AS leaf_budget",
        "int(budget DIV tokens) AS full_epochs",
        "budget % tokens AS rest",
        "ceil(sqrt(docs)) AS bands",
    )
    docs_with_plan = join_lookup(doc_sizes, plan, LEAF_COLUMNS, spread_by="doc_id")
    sampling_hash = shiftrightunsigned(
        xxhash64(lit(mixture.seed), "epoch", "doc_id"), 1
    )
    full_epochs = (
        docs_with_plan.where("full_epochs > 0")
        .withColumn("epoch", expr("explode(sequence(0, full_epochs - 1))"))
        .withColumns({"draw": sampling_hash, "tokens_used": col("n_tokens")})
    )
    partial_epoch = docs_with_plan.where("rest > 0").withColumn(
        "epoch", col("full_epochs")
    )
    columns = [
        "doc_id",
        *LEAF_COLUMNS,
        "epoch",
        "draw",
        "n_tokens",
        "tokens_used",
        "leaf_budget",
    ]
    return full_epochs.select(columns).union(
        _take_token_prefix(partial_epoch.withColumn("draw", sampling_hash)).select(
            columns
        )
    )


def mix_documents(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return the untruncated document, with all columns, for each sample from `select_mixture`."""
    samples = broadcast_if_small(
        materialize(select_mixture(docs, mixture, tokens).select("doc_id"))
    )
    docs = deduplicate_by_id(docs)
    return docs.join(samples, docs["doc_id"] == samples["doc_id"]).select(docs["*"])


def allocate_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a `budget` column to a DataFrame of leaves and their `tokens` counts."""
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = round(
            mixture.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    depths = range(1, len(LEAF_COLUMNS) + 1)
    is_included = reduce(and_, (mixture.weight(depth) > 0 for depth in depths))
    capacity = F.sum(when(is_included, col("tokens") * mixture.max_epochs).otherwise(0))

    budgets = None
    for depth in depths:
        path = LEAF_COLUMNS[:depth]
        nodes = leaves.groupBy(*path).agg(capacity.alias("capacity"))
        if budgets is None:
            nodes = nodes.withColumn("budget", lit(total_budget).cast("long"))
        else:
            nodes = join_lookup(nodes, budgets, path[:-1], spread_by=path[-1])
        budgets = _split_parent_budget(
            nodes.withColumn("weight", mixture.weight(depth)), path
        )
    return leaves.join(budgets, LEAF_COLUMNS, "left").fillna({"budget": 0})


def _split_parent_budget(nodes: DataFrame, path: Sequence[str]) -> DataFrame:
    """Split the parent's `budget` among siblings by `weight`, capping each at its `capacity`.

    Uses water-filling: siblings saturate in order of capacity per unit weight. Each prefix of
    saturated siblings implies an allocation rate for the rest, and the highest such rate exhausts
    the budget. Tokens lost to rounding down are assigned by the largest remainder method.
    """
    siblings = Window.partitionBy(*path[:-1])
    by_saturation = siblings.orderBy(col("capacity") / col("weight"), path[-1])
    saturated_capacity = F.sum("capacity").over(by_saturation) - col("capacity")
    remaining_weight = (
        F.sum("weight").over(siblings)
        - F.sum("weight").over(by_saturation)
        + col("weight")
    )
    allocatable = least("budget", F.sum("capacity").over(siblings))
    by_remainder = siblings.orderBy(col("whole") - col("share"), path[-1])
    rounds_up = row_number().over(by_remainder) <= allocatable - F.sum("whole").over(
        siblings
    )
    return (
        nodes.where("capacity > 0")
        .withColumn("rate", (col("budget") - saturated_capacity) / remaining_weight)
        .withColumn(
            "share", least("capacity", F.max("rate").over(siblings) * col("weight"))
        )
        .withColumn("whole", floor("share"))
        .select(*path, (col("whole") + rounds_up.cast("int")).alias("budget"))
    )


def _take_token_prefix(epoch_docs: DataFrame) -> DataFrame:
    """Select documents that start within their leaf's first `rest` tokens, in sampling order.

    To avoid sorting a whole leaf in one task, its n documents are range-bucketed by sampling hash
    into about sqrt(n) bands. Band totals give each band's start offset, and a running sum within
    the band gives each document's offset.
    """
    band_keys = [*LEAF_COLUMNS, "band"]
    banded = epoch_docs.withColumn("band", expr(f"draw DIV ({_MAX_DRAW} DIV bands)"))
    band_window = Window.partitionBy(*LEAF_COLUMNS).orderBy("band")
    doc_window = Window.partitionBy(*band_keys).orderBy("draw", "doc_id")
    n_tokens = col("n_tokens")
    band_starts = (
        banded.groupBy(*band_keys)
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .select(
            *band_keys,
            (F.sum(n_tokens).over(band_window) - n_tokens).alias("band_start"),
        )
    )
    return (
        join_lookup(banded, band_starts, band_keys, spread_by="doc_id")
        .where("band_start < rest")
        .withColumn(
            "start", col("band_start") + F.sum(n_tokens).over(doc_window) - n_tokens
        )
        .where("start < rest")
        .withColumn("tokens_used", expr("least(n_tokens, rest - start)"))
    )
