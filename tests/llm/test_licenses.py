"""Tests for license matching using handwritten notices and a brute-force reference."""

import random
import re

from telemill.llm.license_templates import TEMPLATES
from telemill.llm.licenses import scan_licenses
from telemill.llm.queries import license_scan
from tests.llm.corpora import (
    index_by_doc_id,
    make_corpus,
    tokenize_alphanumeric,
    generate_prose,
)


def reference_license_match(text):
    words = dict(enumerate(tokenize_alphanumeric(text)))
    for template_index, template in enumerate(TEMPLATES):
        parts = enumerate(re.split(r"[\[\]]", template.text))
        template_words = [
            (word, i % 2) for i, part in parts for word in tokenize_alphanumeric(part)
        ]
        for start in range(-len(template_words), len(words)):
            mismatches = [
                required
                for i, (word, required) in enumerate(template_words, start)
                if words.get(i) != word
            ]
            if not any(mismatches) and 10 * len(mismatches) <= 4 * len(template_words):
                yield max(start, 0), template_index


def test_matches_brute_force_on_corrupted_notices(spark):
    rng = random.Random(1)

    # Simulate corruption by replacing random words and sometimes dropping the leading ones.
    def make_corrupted_notice():
        words = tokenize_alphanumeric(rng.choice(TEMPLATES).text)[
            rng.choice([0, 0, 1, 2]) :
        ]
        return " ".join(
            rng.choice(["the", "zu"]) if rng.random() < 0.12 else w for w in words
        )

    texts = [
        " ".join(make_corrupted_notice() for _ in range(rng.randint(1, 4)))
        for _ in range(120)
    ]
    actual = index_by_doc_id(scan_licenses(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [(m.start, m.template) for m in actual[doc_id].matches] == sorted(
            reference_license_match(text)
        )


def test_allows_variation_only_outside_key_phrases(spark):
    notice = (
        "Redistribution and use in source and binary forms, with or without modification,"
        " are permitted provided that the following conditions are met:"
    )
    texts = [
        notice,
        notice.replace("conditions", "terms"),
        notice.replace("permitted", "banned"),
    ]
    actual = index_by_doc_id(
        scan_licenses(
            make_corpus(spark, [f"{generate_prose(1, 50)}\n{text}" for text in texts])
        )
    )
    assert [actual[i].labels for i in range(3)] == [["bsd"], ["bsd"], []]
    assert actual[0].score == 1 > actual[1].score > actual[2].score == 0


def test_license_scan_reports_every_license_mention(spark, tmp_path):
    texts = [
        "MIT-License, see also the mit license; CC BY-NC cc by",
        "Licensed under the Apache License, Version 2.0.",
        "general public license gnu apache licensed MİT license",
        None,
    ]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = index_by_doc_id(license_scan(spark, str(tmp_path)).drop("score"))
    assert [tuple(actual[i])[1:] for i in range(4)] == [
        (12, 4, 0, 10, "cc-by,mit", "cc-by,cc-by-nc,mit"),
        (8, 1, 3, 3, "apache", "apache,apache-2.0"),
        (8, 0, None, None, "", ""),
        (0, 0, None, None, "", ""),
    ]
