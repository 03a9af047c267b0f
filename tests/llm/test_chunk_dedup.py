"""Tests for content-defined chunking and chunk-level deduplication."""

import random
from itertools import groupby
from string import ascii_lowercase

import numpy as np
import pytest

from telemill.llm import chunk_dedup
from telemill.llm.chunk_dedup import (
    GEAR,
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpora import index_by_doc_id, make_corpus, generate_prose

# Synthetic patterns that are repeated to build periodic text.
REPEAT_PATTERNS = ["and ", "to be or not ", "x", "-=", " ", "哈", "0123456789abcdef"]


def split_into_chunks(text):
    data = text.encode()
    boundaries = find_chunk_boundaries(data, 16)
    return [data[start:end] for start, end in zip(boundaries, boundaries[1:])]


def generate_short_words(seed, num_words, letters):
    """Generate synthetic words of up to `letters` random letters each."""
    rng = random.Random(seed)
    lengths = [rng.randint(1, letters) for _ in range(num_words)]
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=length)) for length in lengths
    )


def reference_chunk_dedup(texts, min_bytes=140):
    """Deduplicate texts sequentially, dropping runs of seen chunks at least `min_bytes` long."""
    seen, results = set(), []
    for text in texts:
        flagged_chunks = []
        for chunk in split_into_chunks(text or ""):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_dup, b"".join(c for _, c in run))
            for is_dup, run in groupby(flagged_chunks, lambda x: x[0])
        ]
        results.append(
            b"".join(
                r for is_dup, r in runs if not is_dup or len(r) < min_bytes
            ).decode()
        )
    return results


def test_hashes_match_gear_recurrence():
    data = np.frombuffer(generate_prose(1, 50).encode(), np.uint8)
    state, expected = 0, []
    for byte in data:
        state = (2 * state + int(GEAR[byte])) % 2**16
        expected.append(state)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_round_trip_without_splitting_characters():
    cjk_text = "".join(chr(0x4E00 + i * i % 997) for i in range(500))
    for text in ["", "a", "a" * 300, generate_prose(2, 300), cjk_text]:
        assert "".join(chunk.decode() for chunk in split_into_chunks(text)) == text
    assert len(split_into_chunks(cjk_text)) > 20


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(3, 1_000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"{text[:500]}inserted{text[500:]}"))
        )
        <= 4
    )


def test_boundaries_are_independent_of_scan_block_size(monkeypatch):
    text = generate_prose(4, 2_000)
    expected = split_into_chunks(text)
    monkeypatch.setattr(chunk_dedup, "STRETCH_BYTES", 101)
    assert split_into_chunks(text) == expected


def test_removes_duplicate_passages_and_keeps_short_lines(spark):
    passage = generate_prose("passage", 51)
    line = generate_prose("line", 12)
    texts = [
        f"{generate_prose(i, 30 + i)} {passage} {generate_prose(-i - 1, 40)}"
        for i in range(20)
    ]
    texts += [
        f"{generate_prose(f'before {i}', 60)}\n{line}\n{generate_prose(f'after {i}', 60)}"
        for i in range(5)
    ]
    texts += [
        f"{generate_prose('twice', 80)} {generate_prose('between', 9)} {generate_prose('twice', 80)}",
        texts[0],
        None,
    ]
    actual = index_by_doc_id(remove_repeated_chunks(make_corpus(spark, texts)))
    assert [actual[i].text for i in range(len(texts))] == reference_chunk_dedup(texts)
    assert sorted(doc_id for doc_id, row in actual.items() if row.n_removed) == [
        *range(1, 20),
        25,
        26,
    ]
    assert actual[26].text == ""


@pytest.mark.parametrize("turn", REPEAT_PATTERNS)
def test_periodic_text_yields_same_chunks_at_any_length(turn, monkeypatch):
    chunks = split_into_chunks(turn * 300)
    assert set(chunks) == set(split_into_chunks(turn * 477))
    monkeypatch.setattr(chunk_dedup, "STRETCH_BYTES", 101)
    assert split_into_chunks(turn * 300) == chunks


def test_hash_ties_do_not_split_multibyte_characters():
    assert find_chunk_boundaries("𝄞".encode() * 5, 1) == [0, 4, 8, 12, 16, 20]


def test_removes_periodic_text_of_varying_lengths(spark):
    repeats = [
        pattern * count for pattern in REPEAT_PATTERNS for count in (400, 250, 700)
    ]
    contexts = [
        (generate_prose(f"before {i}", 30), generate_prose(f"after {i}", 30))
        for i in range(len(repeats))
    ]
    texts = [
        f"{prefix} {repeat} {suffix}"
        for repeat, (prefix, suffix) in zip(repeats, contexts)
    ]
    actual = index_by_doc_id(remove_repeated_chunks(make_corpus(spark, texts)))
    for doc_id, (prefix, suffix) in enumerate(contexts):
        assert actual[doc_id].n_removed > len(repeats[doc_id].encode()) - 80
        assert actual[doc_id].text.startswith(prefix) and actual[doc_id].text.endswith(
            suffix
        )


def test_detects_fifty_word_duplicates_regardless_of_word_length(spark):
    passages = [generate_short_words(i, 50, letters=1 + i % 8) for i in range(200)]
    lines = [generate_short_words(f"line {i}", 25, letters=3) for i in range(20)]
    repeats = passages + lines
    texts = [
        f"{generate_prose(f'before {i}', 30)} {repeat} {generate_prose(f'after {i}', 30)}"
        for i, repeat in enumerate(repeats * 2)
    ]
    intra_doc_repeat = generate_short_words("own", 50, letters=1)
    texts.append(
        f"{intra_doc_repeat} {generate_prose('between', 30)} {intra_doc_repeat}"
    )
    actual = index_by_doc_id(remove_repeated_chunks(make_corpus(spark, texts)))
    duplicate_ids = range(len(repeats), len(repeats) + len(passages))
    assert sorted(doc_id for doc_id, row in actual.items() if row.n_removed) == [
        *duplicate_ids,
        len(texts) - 1,
    ]
    for original_id, doc_id in enumerate(duplicate_ids):
        for start, end in actual[doc_id].spans:
            assert texts[doc_id].encode()[start:end] in texts[original_id].encode()
    assert (
        actual[len(texts) - 1].text
        == f"{intra_doc_repeat} {generate_prose('between', 30)} "
    )
