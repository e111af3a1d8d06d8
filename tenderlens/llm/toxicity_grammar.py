"""A grammar for abusive clauses, composed of five weighted transducers.

The first two tag an insult or a threat as the clause's *head*, and each path through the grammar
has exactly one. The other three weight the head by its context, so "you idiot" scores higher than
"idiot", while "you are no idiot" and "she called him an idiot" score much lower.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from tenderlens.llm.transducers import Arc, Transducer

AIMED = 2.0
IDLE_THREAT = 0.2
NEGATED = 0.1
REPORTED = 0.25
STRONG, MILD = 5.0, 2.5
STEM_SIZES = range(4, 13)

WORD = "word"
INSULT = "insult"
QUOTE = "quote"
STOP = "stop"
INSULT_HEAD, THREAT_HEAD = HEADS = "insult head", "threat head"

# English function words and verbs, grouped by their role in the grammar.
_ENGLISH_ROLES = {
    "target": "you your you're yours yourself u ur he him his he's she her she's they them they're",
    "negation": "not no never nobody neither nor hardly isn't aren't wasn't weren't ain't don't"
    " doesn't didn't won't wouldn't shouldn't can't cannot",
    "report": "said says told wrote writes called quoted quotes claimed claims reported alleged"
    " according shouted yelled",
    "intent": "will shall gonna going want wanna should must hope deserve deserves i'll we'll go",
    "violence": "kill killed murder shoot shot stab strangle hang burn beat hurt punch destroy die",
    "filler": "a an the am is are was were be been to such so very really just total complete ever",
    STOP: "but however although",
}
# English insults: STRONG terms are always insulting, while MILD terms can also describe things.
_ENGLISH_INSULTS = {
    STRONG: "idiot idiots moron morons imbecile cretin loser losers scum scumbag bastard bitch"
    " asshole dumbass jackass dickhead shithead halfwit lowlife",
    MILD: "stupid dumb idiotic moronic pathetic worthless useless disgusting ugly vile filthy trash"
    " garbage clown fool jerk freak creep coward vermin",
}
_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|[.!?;\n"“”«»]""")
_PUNCTUATION = dict.fromkeys(".!?;\n", STOP) | dict.fromkeys('"“”«»', QUOTE)


class Token(NamedTuple):
    """The grammar's input symbol for a word."""

    role: str
    weight: float = 0.0


_PLAIN_WORD = Token(WORD)


@dataclass(frozen=True)
class Lexicon:
    """Maps lowercase words to roles and insult weights. A `stem*` entry matches by prefix."""

    roles: Mapping[str, str]
    insults: Mapping[str, float]

    def token(self, word: str) -> Token:
        """Return the token for a word, summing the weights of all matching insult entries."""
        if role := _PUNCTUATION.get(word) or self.roles.get(word):
            return Token(role)
        if word[: STEM_SIZES.start] not in self._beginnings:
            return _PLAIN_WORD
        weight = sum(filter(None, map(self.insults.get, get_matching_entries(word))))
        return Token(INSULT if weight else WORD, weight)

    @cached_property
    def _beginnings(self) -> frozenset[str]:
        return frozenset(entry[: STEM_SIZES.start] for entry in self.insults)


ENGLISH = Lexicon(
    {word: role for role, words in _ENGLISH_ROLES.items() for word in words.split()},
    {
        word: weight
        for weight, words in _ENGLISH_INSULTS.items()
        for word in words.split()
    },
)


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words, clause delimiters and quotation marks."""
    return _TOKEN.findall(text.lower().replace("’", "'"))


def get_matching_entries(word: str) -> list[str]:
    """Return the lexicon entries that would match a word: the word itself and its stems."""
    return [word, *[word[:size] + "*" for size in STEM_SIZES if size <= len(word)]]


def clause_grammar() -> Transducer:
    """Build the transducer that scores the tokens of one clause."""
    transducers = (
        Transducer(None, _insult_arcs),
        Transducer(False, _threat_arcs),
        Transducer((None, False), _target_arcs, _target_weight),
        Transducer(False, _negation_arcs),
        Transducer((False, False), _reported_speech_arcs),
    )
    return reduce(Transducer.compose, transducers)


def _insult_arcs(state: None, token: Token) -> Iterator[Arc]:
    yield Arc(state, token.role)
    if token.role == INSULT:
        yield Arc(state, INSULT_HEAD, token.weight)


def _threat_arcs(has_intent: bool, role: str) -> Iterator[Arc]:
    """Tag threats matching `intent (filler | negation | target)* violence`."""
    in_scope = has_intent and role in ("filler", "negation", "target")
    yield Arc(role == "intent" or in_scope, role)
    if has_intent and role == "violence":
        yield Arc(False, THREAT_HEAD, STRONG)


def _target_arcs(state: tuple[str | None, bool], role: str) -> Iterator[Arc]:
    """Allow at most one head, and track whether the clause refers to a person."""
    head, has_target = state
    if role not in HEADS:
        yield Arc((head, has_target or role == "target"), role)
    elif head is None:
        yield Arc((role, has_target), role)


def _target_weight(state: tuple[str | None, bool]) -> float:
    head, has_target = state
    if head and has_target:
        return AIMED
    return {INSULT_HEAD: 1.0, THREAT_HEAD: IDLE_THREAT}.get(head, 0.0)


def _negation_arcs(is_negated: bool, role: str) -> Iterator[Arc]:
    """Downweight heads matching `negation (filler | intent | insult)* head`."""
    in_scope = is_negated and role in ("filler", "intent", INSULT)
    weight = NEGATED if is_negated and role in HEADS else 1.0
    yield Arc(role == "negation" or in_scope, role, weight)


def _reported_speech_arcs(state: tuple[bool, bool], role: str) -> Iterator[Arc]:
    """Downweight heads that follow a reporting verb or appear inside quotation marks."""
    is_reported, is_quoted = state
    weight = REPORTED if any(state) and role in HEADS else 1.0
    yield Arc(
        (is_reported or role == "report", is_quoted != (role == QUOTE)), role, weight
    )
