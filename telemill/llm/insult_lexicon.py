"""Learn a lexicon of insulting words and stems from documents with toxicity labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    tanh,
    transform,
    xxhash64,
)

from telemill.llm.corpus import deduplicate_by_id, text_or_empty
from telemill.llm.storing import materialize, materialized_step
from telemill.runtime.scratch import scratch_scope
from telemill.runtime.sizing import broadcast_if_small

STEM_LETTERS = range(4, 11)
# Priors: the odds that a word is an insult, and the toxic rate of documents that contain one.
INSULT_PRIOR_ODDS = 1e-5
INSULT_PRECISION = 0.95
# Stems must generalize to unseen words, so cap the evidence from any one frequent word form.
DOCS_PER_FORM = 3
MIN_WEIGHT = 0.3

SHINGLE_WORDS = 5
SKETCH_SHINGLES = 16
NEAR_DUPLICATE_THRESHOLD = 0.5


@dataclass(frozen=True)
class InsultLexicon:
    """Insult scores from 0 to 1 for lowercase words. An exact word match overrides its stems."""

    words: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)

    def weight(self, word: str) -> float:
        if word in self.words:
            return self.words[word]
        return max(
            self.stems.get(word[:stem_length], 0.0) for stem_length in STEM_LETTERS
        )


def learn_insults(
    docs: DataFrame, labels: DataFrame, max_entries: int = 50_000
) -> InsultLexicon:
    """Learn words and stems that are strongly overrepresented in toxic documents and rare elsewhere.

    All labelled documents (`doc_id`, `toxic` 0 or 1) are counted after near-duplicate removal. A
    document is dropped only if its five-word shingles have a Jaccard similarity of at least 0.5
    with those of an earlier document with the same label.

    Null labels are ignored, and conflicting labels resolve to toxic. The lexicon is empty unless
    both classes are present. It keeps the most frequent words and stems, up to `max_entries` each.
    """
    with scratch_scope():
        counts = materialize(_word_counts(deduplicate_by_id(docs), labels))
        toxic_count, total_count = counts.agg(F.sum("toxic"), F.sum("docs")).first()
        if not toxic_count or toxic_count == total_count:
            return InsultLexicon()
        weight = _weight_of_evidence(chance=toxic_count / total_count)

        word_forms = (
            counts.withColumn("letters", explode(lit(list(STEM_LETTERS))))
            .where("letters <= length(word)")
            .withColumn("stem", expr("left(word, letters)"))
        )
        capped_doc_count = least("docs", lit(DOCS_PER_FORM))
        stems = (
            word_forms.groupBy("stem")
            .agg(
                F.sum(capped_doc_count * col("toxic") / col("docs")).alias("toxic"),
                F.sum(capped_doc_count).alias("docs"),
                count("*").alias("forms"),
            )
            .withColumn("weight", weight)
            .where(f"forms > 1 AND weight > {MIN_WEIGHT}")
        )
        stems = _most_frequent(stems, "stem", max_entries)

        stem_matches = word_forms.join(broadcast_if_small(stems), "stem")
        inherited_weights = stem_matches.groupBy("word").agg(
            F.max("weight").alias("inherited")
        )
        words = (
            counts.join(inherited_weights, "word", "left")
            .withColumn(
                "weight", coalesce(expr("(toxic + inherited) / (docs + 1)"), weight)
            )
            .where(f"inherited IS NOT NULL OR weight > {MIN_WEIGHT}")
            .withColumn("weight", expr(f"if(weight > {MIN_WEIGHT}, weight, 0)"))
        )
        words = _most_frequent(words, "word", max_entries)
        return InsultLexicon(dict(words.collect()), dict(stems.collect()))


def _word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the labelled `docs` that contain each `word`, and how many of them are `toxic`."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    verdicts = labels.where("toxic IS NOT NULL").groupBy("doc_id")
    verdicts = materialize(verdicts.agg(F.max(col("toxic").cast("int")).alias("toxic")))

    # Duplicates of a single toxic text would make every rare word in it look like an insult.
    duplicates = _find_near_duplicates(texts, verdicts)
    examples = materialize(
        verdicts.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    )
    return (
        texts.join(broadcast_if_small(examples), "doc_id")
        .select(explode(array_distinct(_tokenize("text"))).alias("word"), "toxic")
        .groupBy("word")
        .agg(count("*").alias("docs"), F.sum("toxic").alias("toxic"))
    )


@materialized_step
def _find_near_duplicates(texts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the `doc_id` of each detected near-duplicate of an earlier document with its label.

    Each adjacent pair of a text's smallest shingle hashes forms a blocking key. The lowest `doc_id`
    per key is only a candidate original, verified by Jaccard similarity over the full shingle sets.
    """
    sketch = F.slice(sort_array(_shingles("text")), 1, SKETCH_SHINGLES)
    labelled_texts = texts.join(broadcast_if_small(verdicts), "doc_id")
    blocking_keys = materialize(
        labelled_texts.select(
            "doc_id", "toxic", explode(_hash_windows(sketch, 2)).alias("key")
        )
    )
    first_doc_per_key = materialize(
        blocking_keys.groupBy("toxic", "key")
        .agg(F.min("doc_id").alias("original"), count("*").alias("holders"))
        .where("holders > 1")
    )
    candidate_pairs = materialize(
        blocking_keys.join(broadcast_if_small(first_doc_per_key), ["toxic", "key"])
        .where("doc_id <> original")
        .select("doc_id", "original")
        .distinct()
    )

    candidate_ids = candidate_pairs.select(
        explode(F.array("doc_id", "original")).alias("doc_id")
    ).distinct()
    candidate_texts = materialize(
        texts.join(broadcast_if_small(candidate_ids), "doc_id")
    )
    original_texts = candidate_texts.toDF("original", "original_text")
    intersection_size = size(array_intersect("own", "other"))
    return (
        candidate_pairs.join(candidate_texts, "doc_id")
        .join(original_texts, "original")
        .select(
            "doc_id",
            _shingles("text").alias("own"),
            _shingles("original_text").alias("other"),
        )
        .groupBy("doc_id")
        .agg(
            F.max(intersection_size / size(array_union("own", "other"))).alias(
                "similarity"
            )
        )
        .where(col("similarity") >= NEAR_DUPLICATE_THRESHOLD)
        .select("doc_id")
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"\p{L}+"), 0)


def _shingles(text_col: str) -> Column:
    return array_distinct(_hash_windows(_tokenize(text_col), SHINGLE_WORDS))


def _hash_windows(items: Column, width: int) -> Column:
    """Hash each sliding window of `width` items, or the whole array if it is shorter."""

    def hash_slices(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array) - width + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(F.slice(array, start, width)))

    # Bind `items` to a lambda argument so it is evaluated once instead of once per window.
    return transform(F.array(items), hash_slices)[0]


def _weight_of_evidence(chance: float) -> Column:
    """Return the posterior probability that an entry is an insult, times its smoothed precision."""
    toxic_count = col("toxic")
    clean_count = col("docs") - col("toxic")
    log_odds = (
        log(INSULT_PRIOR_ODDS)
        + toxic_count * log(INSULT_PRECISION / chance)
        + clean_count * log((1 - INSULT_PRECISION) / (1 - chance))
    )
    return (
        (1 + tanh(log_odds / 2))
        / 2
        * (toxic_count + INSULT_PRECISION)
        / (col("docs") + 1)
    )


def _most_frequent(entries: DataFrame, key_col: str, limit: int) -> DataFrame:
    top_entries = entries.orderBy(desc("docs"), key_col).limit(limit)
    return materialize(
        top_entries.select(key_col, F.round("weight", 6).alias("weight"))
    )
