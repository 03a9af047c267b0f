"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = "ba ke li mo nu ra se ti vo zu é ña ßo".split()
_STOP_WORDS = "the of and to in a is it".split()


def generate_prose(seed, num_words):
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng = random.Random(seed)
    words = []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(f"{word}." if i == num_words - 1 or rng.random() < 0.08 else word)
    return " ".join(words)


def tokenize_alphanumeric(text):
    """Split text on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def tokenize_whitespace(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return spark.createDataFrame(
        [(*doc, lang, source) for doc in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def index_by_doc_id(df):
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
