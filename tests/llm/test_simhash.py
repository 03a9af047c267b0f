"""Test SimHash fingerprints, Golay keys, edges and connected components against brute force."""

import random
import re
from itertools import combinations, combinations_with_replacement

import numpy as np
from xxhash import xxh64_intdigest

from telemill.llm.components import connected_components
from telemill.llm.golay import GolayDecoder
from telemill.llm.hamming_join import fuzzy_keys, cluster_fingerprints
from telemill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import index_by_doc_id, make_corpus, generate_prose


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in starts]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in columns),
        2,
    )


def reference_connected_components(fingerprints):
    """Return the lowest index in each unsigned fingerprint's component (Hamming distance <= 4)."""
    roots = {}
    for start in range(len(fingerprints)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                distances = (
                    (fp ^ fingerprints[node]).bit_count() for fp in fingerprints
                )
                stack += [
                    other for other, distance in enumerate(distances) if distance <= 4
                ]
    return [roots[node] for node in range(len(fingerprints))]


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_simhash_matches_reference():
    texts = [
        "",
        " \n",
        "One",
        "ÀB c\x0bD",
        "a b c d e",
        "x " * 9,
        generate_prose(1, 60_000),
    ]
    assert [simhash(text.encode()) % 2**64 for text in texts] == list(
        map(reference_simhash, texts)
    )


def test_words_within_hamming_distance_two_share_a_codeword():
    decoder = GolayDecoder()
    error_masks = [
        0,
        *(1 << a | 1 << b for a, b in combinations_with_replacement(range(23), 2)),
    ]
    for word in random.Random(1).sample(range(2**23), 40):
        positions, indices = decoder.nearby(word ^ np.array(error_masks))
        assert set(np.bincount(positions)) <= {1, 6}
        assert len(set(positions[np.isin(indices, indices[positions == 0])])) == len(
            error_masks
        )


def test_fingerprints_at_hamming_distance_four_share_a_join_key():
    decoder = GolayDecoder()
    bit_positions = [*range(0, 64, 3), 10, 11, 22, 32, 43, 53]
    error_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(bit_positions, 4)
    ]
    for seed in range(4):
        original = random.Random(seed).getrandbits(64)
        original_keys = fuzzy_keys(to_signed_int64([original]), decoder)["key"]
        variants = fuzzy_keys(
            to_signed_int64([original ^ mask for mask in error_masks]), decoder
        )
        assert len(
            np.unique(variants["fingerprint"][np.isin(variants["key"], original_keys)])
        ) == len(error_masks)


def test_tiling_a_skewed_bucket_preserves_components(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    fingerprints = sorted({centre ^ rng.getrandbits(21) for _ in range(400)})
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    roots = dict(cluster_fingerprints(df, tile_rows=4).collect())
    expected = [fingerprints[i] for i in reference_connected_components(fingerprints)]
    assert [roots.get(fp, fp) for fp in fingerprints] == expected
    assert 20 < len(set(expected)) < 300


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(200, 400)),
        (500, 500),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 400), 900], 200
    )


def test_groups_match_brute_force_and_dedup_keeps_one_document_per_group(spark):
    originals = [generate_prose(seed, 600) for seed in range(8)]
    edited = [
        f"{text} {generate_prose(extra, extra)}"
        for text in originals[:4]
        for extra in (1, 5, 20, 50)
    ]
    texts = [*edited, *originals, originals[7], None, "", "\t"]
    expected = reference_connected_components(
        [reference_simhash(text) for text in texts]
    )
    docs = make_corpus(spark, texts)
    actual = index_by_doc_id(find_near_duplicate_groups(docs))
    assert [actual[doc_id].component_id for doc_id in range(len(texts))] == expected
    assert index_by_doc_id(drop_near_duplicates(docs)).keys() == set(expected)
    assert expected[len(edited)] == 0
