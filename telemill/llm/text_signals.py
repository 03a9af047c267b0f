"""Text quality signals, computed as row-level Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from telemill.llm.corpus import deduplicate_by_id, text_or_empty
from telemill.llm.words import WHITESPACE_TOKEN_PATTERN, split_on_whitespace

REPEAT_WINDOW = 5

# Each signal counts its pattern's matches in the text prefixed with a space. Java's \s matches
# ASCII whitespace. Patterns that start with a simple character class are the fastest to scan for.
_WORD_PATTERNS = {
    "n_echo_words": r"\s(\S++)(?=\s++\1(?!\S))",
    "n_short_words": r"\s\p{L}{1,3}+(?!\S)",
    "n_odd_words": r"\p{Punct}(?:(?<=\s.)\p{Punct}*+(?!\S)|\p{Punct}(?<=\p{L}[^.,\"')]{2}))",
}
# These run on the much shorter text that remains after removing spaces and the letters a-z.
_CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_marks": r"\p{Punct}",
    "n_exclamations": r"[!?]",
    "n_digits": r"[0-9]",
    "n_capitals": r"\p{Lu}",
}


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the following counts, tokenizing with `split_on_whitespace`:

    - `n_words`, `n_distinct_words` and `word_chars` (total code points in words).
    - `n_repeat_words`: words in repeated five-word windows, including the first occurrence.
    - `n_echo_words`: words identical to the next word.
    - `n_lines`: non-blank lines. `n_dup_lines`: those that duplicate an earlier line.
    - `n_symbols`, `n_marks`, `n_exclamations`, `n_digits` and `n_capitals`: characters per class.
    - `n_short_words`: words of up to three letters, which covers most function words.
    - `n_odd_words`: punctuation-only words, or words with several unusual marks after a letter.
    """
    text, words = col("text"), col("words")
    derived_columns = {
        "words": split_on_whitespace(text),
        "lines": F.filter(
            split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
        ),
        "padded": concat(lit(" "), text),
        "unusual": regexp_replace(text, "[a-z ]+", ""),
    }
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(array_join(words, "")),
        "n_repeat_words": _count_repeated_words(words, col("codes")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    for source_col, patterns in (
        ("padded", _WORD_PATTERNS),
        ("unusual", _CHARACTER_PATTERNS),
    ):
        counts |= {
            name: regexp_count(source_col, lit(pattern))
            for name, pattern in patterns.items()
        }
    return (
        deduplicate_by_id(docs)
        .select("doc_id", text_or_empty().alias("text"))
        .withColumns(derived_columns)
        .withColumn("codes", _window_codes(words))
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda reads it for every element."""
    return transform(array(value), func)[0]


def _window_codes(words: Column) -> Column:
    """Return a sorted array with one 64-bit code per window.

    The high 32 bits hash the window's first, middle and last words; the low 32 hold its start.
    """

    def encode_window(first: Column, start: Column) -> Column:
        middle = words[start + REPEAT_WINDOW // 2]
        last = words[start + (REPEAT_WINDOW - 1)]
        return shiftleft(F.hash(first, middle, last).cast("long"), 32).bitwiseOR(start)

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return sort_array(transform(first_words, encode_window))


def _count_repeated_words(words: Column, codes: Column) -> Column:
    """Count words in repeated windows, comparing text only for windows with matching hashes."""

    def has_duplicate_hash(code: Column, index: Column) -> Column:
        differences = (
            code.bitwiseXOR(get(codes, index + offset)) for offset in (-1, 1)
        )
        return least(*(shiftrightunsigned(bits, 32) for bits in differences)) == 0

    def decode_window(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("at"))

    candidates = sort_array(
        transform(F.filter(codes, has_duplicate_hash), decode_window)
    )
    return _let(_let(candidates, _duplicate_window_starts), _count_covered_words)


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["text"].isin(
            [get(ordered, index + offset)["text"] for offset in (-1, 1)]
        )

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, counting overlaps once."""
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)
