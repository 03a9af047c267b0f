"""A weighted pattern grammar for detecting abusive clauses.

The input is a clause encoded as word classes. A cascade of five transducers links insults and harm
verbs to a target, converts them to matches, and down-weights negated matches and reported speech.
"""

from __future__ import annotations

from functools import reduce

from telemill.llm.transducers import Arc, ArcTable, Transducer

WORD = "WORD"
INSULTING = "INSULTING"
HARM = "HARM"
INTENT = "INTENT"
TARGET = "TARGET"
NEGATION = "NEGATION"
REPORT = "REPORT"
QUOTE = "QUOTE"
_AIMED_INSULTING = "AIMED_INSULTING"
_AIMED_HARM = "AIMED_HARM"

# The closed word classes in English, German, French and Spanish. Insults are learned from labels.
WORDS_BY_CLASS = {
    TARGET: "you your yourself him her them du dich dir euch tu toi te vous ti usted eres",
    HARM: "kill murder hurt stab shoot strangle töten umbringen erschießen tuer égorger matar",
    INTENT: "will ll shall gonna going werde werden vais allons voy vamos",
    NEGATION: "not no never nobody nicht kein keine nie ne pas jamais nunca",
    REPORT: "said says wrote called claimed quoted sagte schrieb nannte disait écrit dijo llamó",
    QUOTE: '" “ ” „ « »',
}

# Number of following words within the scope of a target, harm verb or negation.
TARGET_WINDOW = 4
HARM_WINDOW = 2
NEGATION_WINDOW = 3

# An untargeted word reaches a score of 0.5 only if it is almost always an insult.
UNTARGETED_INSULT_WEIGHT = 0.55
THREAT_WITH_INTENT_WEIGHT = 0.95
THREAT_WITHOUT_INTENT_WEIGHT = 0.4
NEGATION_WEIGHT = 0.25
REPORTED_SPEECH_WEIGHT = 0.35


def _target(reaches: tuple[int, int], symbol: str) -> Arc:
    after_target, after_harm = reaches
    decremented = (max(after_target - 1, 0), max(after_harm - 1, 0))
    if symbol == TARGET:
        return Arc((TARGET_WINDOW, 0), _AIMED_HARM if after_harm else symbol)
    if symbol == HARM:
        return (
            Arc(decremented, _AIMED_HARM)
            if after_target
            else Arc((0, HARM_WINDOW), symbol)
        )
    return Arc(
        decremented,
        _AIMED_INSULTING if symbol == INSULTING and after_target else symbol,
    )


def _insult_transition(state: None, symbol: str) -> Arc:
    if symbol == _AIMED_INSULTING:
        return Arc(state, "aimed insult")
    return (
        Arc(state, "insult", UNTARGETED_INSULT_WEIGHT)
        if symbol == INSULTING
        else Arc(state, symbol)
    )


def _threat_transition(announced: bool, symbol: str) -> Arc:
    if symbol == _AIMED_HARM:
        return Arc(
            announced,
            "threat",
            THREAT_WITH_INTENT_WEIGHT if announced else THREAT_WITHOUT_INTENT_WEIGHT,
        )
    return Arc(announced or symbol == INTENT, symbol)


def _negation_transition(reach: int, symbol: str) -> Arc:
    if reach and is_match(symbol):
        return Arc(0, f"negated {symbol}", NEGATION_WEIGHT)
    return Arc(NEGATION_WINDOW if symbol == NEGATION else max(reach - 1, 0), symbol)


def _reported_speech_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    after_reporting_verb, in_quotes = state
    if any(state) and is_match(symbol):
        return Arc(state, f"reported {symbol}", REPORTED_SPEECH_WEIGHT)
    if symbol == QUOTE:
        return Arc((False, not in_quotes), symbol)
    return Arc((after_reporting_verb or symbol == REPORT, in_quotes), symbol)


def is_match(symbol: str) -> bool:
    """Return whether `symbol` is a matched pattern (lowercase), not a word class (uppercase)."""
    return symbol.islower()


def build_layers() -> list[Transducer]:
    return [
        Transducer((0, 0), _target),
        Transducer(None, _insult_transition),
        Transducer(False, _threat_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
    ]


def build_abuse_grammar() -> ArcTable:
    """Compose all layers into a single transducer that takes one transition per word."""
    return reduce(Transducer.then, build_layers()).tabulate(
        [WORD, INSULTING, *WORDS_BY_CLASS]
    )
