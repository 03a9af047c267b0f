"""Score toxicity by matching clauses against a weighted finite-state grammar."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import prod

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from telemill.llm.abuse_grammar import (
    WORDS_BY_CLASS,
    HARM,
    INSULTING,
    WORD,
    build_abuse_grammar,
    is_match,
)
from telemill.llm.batches import Batches, split_text_batches
from telemill.llm.corpus import select_utf8_texts
from telemill.llm.insult_lexicon import InsultLexicon
from telemill.llm.transducers import ArcTable, transduce

_CLAUSE = re.compile(r"[^.!?;\n]+[.!?]*[\"”»]?")
_TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")
_CONTRACTED_NOT = re.compile(r"n['’]t\b")

_MATCHED_CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "patterns": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "clauses": pa.list_(_MATCHED_CLAUSE_TYPE),
    }
)


def score_toxicity(docs: DataFrame, lexicon: InsultLexicon) -> DataFrame:
    """Return each document's `doc_id`, toxicity `score` (0 to 1) and matched `clauses`.

    Each clause has `start` and `end` character offsets, its matched `patterns` and their score.
    For example, "you are a fool" scores higher than "fool", while "you are no fool" and "they
    called you a fool" score much lower. A document's score is the probability that at least one
    match is a true positive, and depends only on its own text.

    Null and empty texts score zero, and long texts are not truncated. Ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    grammar = build_abuse_grammar()

    def score_batches(batches: Batches) -> Batches:
        matcher = ClauseMatcher(grammar, lexicon)
        for batch in split_text_batches(batches):
            texts = (
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            )
            doc_clauses = [list(matcher.clauses(text)) for text in texts]
            scores = [
                _noisy_or(clause["score"] for clause in clauses)
                for clauses in doc_clauses
            ]
            yield pa.record_batch(
                [batch["doc_id"], scores, doc_clauses], schema=_SCORE_SCHEMA
            )

    return select_utf8_texts(docs).mapInArrow(
        score_batches, from_arrow_schema(_SCORE_SCHEMA)
    )


class ClauseMatcher:
    """Matches the clauses of a text against the grammar.

    Every pattern requires an insult or harm term, so other clauses are skipped before tokenization.
    """

    def __init__(self, grammar: ArcTable, lexicon: InsultLexicon):
        self._grammar = grammar
        self._insults = lexicon
        self._classes = {
            word: name
            for name in WORDS_BY_CLASS
            for word in WORDS_BY_CLASS[name].split()
        }
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        insult_words = [word for word, weight in lexicon.words.items() if weight]
        for trigger in [*insult_words, *lexicon.stems, *WORDS_BY_CLASS[HARM].split()]:
            self._triggers.add_word(trigger)
        self._triggers.make_automaton()

    def clauses(self, text: str) -> Iterator[dict]:
        if not self._may_match(text):
            return
        for clause in _CLAUSE.finditer(text):
            if self._may_match(clause[0]) and (matches := self._matches(clause[0])):
                patterns, weights = zip(*matches)
                span = {"start": clause.start(), "end": clause.end()}
                yield {
                    **span,
                    "patterns": sorted(set(patterns)),
                    "score": _noisy_or(weights),
                }

    def _may_match(self, text: str) -> bool:
        return any(self._triggers.iter(text.lower()))

    def _matches(self, clause: str) -> list[tuple[str, float]]:
        tokens = _TOKEN.findall(_CONTRACTED_NOT.sub(" not", clause.lower()))
        tags = [self._tag(token) for token in tokens]
        arcs = transduce(self._grammar, (symbol for symbol, _ in tags))
        return [
            (output, arc_weight * lexical_weight)
            for (output, arc_weight), (_, lexical_weight) in zip(arcs, tags)
            if is_match(output)
        ]

    def _tag(self, token: str) -> tuple[str, float]:
        if token in self._classes:
            return self._classes[token], 1.0
        weight = self._insults.weight(token)
        return (INSULTING, weight) if weight else (WORD, 1.0)


def _noisy_or(probabilities: Iterable[float]) -> float:
    return 1.0 - prod(1.0 - probability for probability in probabilities)
