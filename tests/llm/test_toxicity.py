"""Test the abuse grammar and the learned lexicon. All abusive sentences are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import expr

from telemill.llm.abuse_grammar import (
    WORDS_BY_CLASS,
    INSULTING,
    WORD,
    build_abuse_grammar,
    build_layers,
)
from telemill.llm.insult_lexicon import InsultLexicon, _word_counts, learn_insults
from telemill.llm.queries import read_table, toxicity_scores
from telemill.llm.toxicity import ClauseMatcher
from telemill.llm.transducers import transduce
from tests.llm.corpora import index_by_doc_id, make_corpus, generate_prose

MATCHER = ClauseMatcher(
    build_abuse_grammar(), InsultLexicon({"fool": 1, "dolton": 0}, {"dolt": 0.95})
)


@pytest.mark.parametrize(
    ("text", "patterns", "toxic"),
    [
        ("You are a fool.", ["aimed insult"], True),
        ("What doltish talk", ["insult"], True),
        ("You aren't a fool.", ["negated aimed insult"], False),
        ("That is not so. Fool!", ["insult"], True),
        ("They called you a fool", ["reported aimed insult"], False),
        ('The word "fool" is rude', ["reported insult"], False),
        ("I will kill you", ["threat"], True),
        ("Te voy a matar", ["threat"], True),
        ("I will never hurt you", ["negated threat"], False),
        ('The note said "I will hurt you."', ["reported threat"], False),
        ("This will kill the process in Dolton, a foolproof way", [], False),
    ],
)
def test_clauses_are_scored_by_matched_pattern(text, patterns, toxic):
    clauses = list(MATCHER.clauses(text))
    assert [pattern for clause in clauses for pattern in clause["patterns"]] == patterns
    assert any(clause["score"] >= 0.5 for clause in clauses) == toxic


def test_composed_transducer_matches_layers_applied_sequentially():
    alphabet = [WORD, INSULTING, *WORDS_BY_CLASS]
    rng = random.Random(1)
    grammar = build_abuse_grammar()
    for _ in range(300):
        symbols = rng.choices(alphabet, k=12)
        arcs = [(symbol, 1.0) for symbol in symbols]
        for state, transition in build_layers():
            for i, (symbol, weight) in enumerate(arcs):
                state, output, factor = transition(state, symbol)
                arcs[i] = output, weight * factor
        assert list(transduce(grammar, symbols)) == arcs


def test_lexicon_learns_stems_and_ignores_duplicates(spark):
    suffixes = "ig ung er lich bar haft sam los chen heit".split()
    toxic_texts = [
        f"{generate_prose(f'rude {i}', 40)} grob{suffix}"
        for i, suffix in enumerate(suffixes * 2)
    ]
    duplicates = [f"{generate_prose('copied', 40)} innocent"] * 30
    clean_texts = [
        f"{generate_prose(seed, 40)}{' grobmotorik' * (seed < 2)}"
        for seed in range(150)
    ]
    labels = [(doc_id, int(doc_id < 50)) for doc_id in range(200)] + [
        (0, None),
        (1, 0),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = learn_insults(
        make_corpus(spark, toxic_texts + duplicates + clean_texts), labels
    )
    assert lexicon.weight("grobian") > 0.7
    assert lexicon.weight("grobmotorik") < 0.4
    assert lexicon.weight("innocent") == lexicon.weight("the") == 0


def test_word_counts_deduplicate_only_near_duplicates(spark):
    words = f"{generate_prose('vocabulary', 60)} shuffled".split()
    texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(30)
    ]
    texts += [
        f"{generate_prose('footer', 100)} framed {generate_prose(seed, 70)}"
        for seed in range(30)
    ]
    texts += [
        f"{generate_prose('copied', 100)} edited {generate_prose(seed, 5)}"
        for seed in range(30)
    ]
    texts += ["tiny text", "tiny text", "tiny note", "", None]
    labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(len(texts))], "doc_id long, toxic int"
    )
    counts = {
        row.word: row.docs
        for row in _word_counts(make_corpus(spark, texts), labels).collect()
    }
    assert [counts[word] for word in ("shuffled", "framed", "edited", "tiny")] == [
        30,
        30,
        1,
        2,
    ]


def test_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = toxicity_scores(spark, data_dir).where("held_out")
    rows = scored.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.85 * sum(row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = read_table(spark, sample_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert index_by_doc_id(toxicity_scores(spark, str(tmp_path))) == index_by_doc_id(
        toxicity_scores(spark, sample_dir)
    )
