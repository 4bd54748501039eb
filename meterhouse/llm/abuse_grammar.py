"""A finite-state grammar of abusive clauses, composed of five small transducers.

The transducers consume word classes. The first two emit a ``Pattern`` for each insult or violent
term, and the others mark it as negated, reported or targeted at someone. All are scoped to a single
clause, except that reported speech extends to the end of the sentence or quotation.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import reduce
from itertools import product
from typing import NamedTuple

INTENT_WINDOW = 3
NEGATION_WINDOW = 3
TARGET_WINDOW_BEFORE = 5
TARGET_WINDOW_AFTER = 2


class Symbol(IntEnum):
    """Word and punctuation classes. ``PAUSE`` and all higher values end a clause."""

    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    PAUSE = 7
    QUOTE = 8
    SENTENCE_END = 9
    LINE_END = 10


class Pattern(NamedTuple):
    """A match within a clause. Violence preceded by an intent word is classified as a threat."""

    kind: str
    aimed: bool = False
    negated: bool = False
    reported: bool = False

    @property
    def name(self) -> str:
        """A description such as ``aimed negated threat``."""
        return " ".join(
            [*(flag for flag in self._fields[1:] if getattr(self, flag)), self.kind]
        )


PATTERNS = [
    Pattern(kind, *flags)
    for kind in ("insult", "threat", "violence")
    for flags in product((False, True), repeat=3)
]

Token = Symbol | Pattern
Move = tuple[Hashable, tuple[Token, ...]]


class Transducer(NamedTuple):
    """A deterministic transducer whose ``step`` returns the next state and the output tokens."""

    start: Hashable
    step: Callable[[Hashable, Token], Move]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(state: tuple[Hashable, Hashable], token: Token) -> Move:
        first_state, first_output = first.step(state[0], token)
        second_state, output = state[1], ()
        for intermediate_token in first_output:
            second_state, second_output = second.step(second_state, intermediate_token)
            output += second_output
        return (first_state, second_state), output

    return Transducer((first.start, second.start), step)


def _ends_clause(token: Token) -> bool:
    return isinstance(token, Symbol) and token >= Symbol.PAUSE


def _update_countdown(
    reach: int, token: Token, trigger: Symbol, window_size: int
) -> int:
    """Return how many more words of the clause fall within the last ``trigger``'s window."""
    if token is trigger:
        return window_size
    return 0 if _ends_clause(token) else max(reach - 1, 0)


def _match_insult(state: None, token: Token) -> Move:
    return state, (Pattern("insult") if token is Symbol.INSULT else token,)


def _match_threat(reach: int, token: Token) -> Move:
    output = (
        Pattern("threat" if reach else "violence")
        if token is Symbol.VIOLENCE
        else token
    )
    return _update_countdown(reach, token, Symbol.INTENT, INTENT_WINDOW), (output,)


def _mark_negation(reach: int, token: Token) -> Move:
    output = (
        token._replace(negated=True) if reach and isinstance(token, Pattern) else token
    )
    return _update_countdown(reach, token, Symbol.NEGATION, NEGATION_WINDOW), (output,)


def _mark_reported_speech(state: tuple[bool, bool], token: Token) -> Move:
    after_verb, in_quote = state
    if isinstance(token, Pattern):
        return state, (token._replace(reported=after_verb or in_quote),)
    after_verb = token is Symbol.REPORT or (after_verb and token < Symbol.QUOTE)
    in_quote = token is not Symbol.LINE_END and in_quote != (token is Symbol.QUOTE)
    return (after_verb, in_quote), (token,)


def _mark_target(state: tuple[int, Pattern | None, int], token: Token) -> Move:
    """Mark targeted patterns, briefly buffering any with no preceding target in case one follows."""
    reach, pending, lookahead = state
    next_reach = _update_countdown(reach, token, Symbol.TARGET, TARGET_WINDOW_BEFORE)
    flushed = (pending._replace(aimed=token is Symbol.TARGET),) if pending else ()
    if isinstance(token, Pattern):
        if reach:
            return (next_reach, None, 0), (*flushed, token._replace(aimed=True))
        return (next_reach, token, TARGET_WINDOW_AFTER), flushed
    if lookahead > 1 and token is not Symbol.TARGET and not _ends_clause(token):
        return (next_reach, pending, lookahead - 1), ()
    return (next_reach, None, 0), flushed


CASCADE = (
    Transducer(None, _match_insult),
    Transducer(0, _match_threat),
    Transducer(0, _mark_negation),
    Transducer((False, False), _mark_reported_speech),
    Transducer((0, None, 0), _mark_target),
)


def compile_grammar() -> list[list[tuple[int, tuple[int, ...]]]]:
    """Compile the cascade into a transition table indexed by state and symbol.

    Each entry holds the next state and the emitted patterns, as indices into ``PATTERNS``.
    State 0 is the start state.
    """
    grammar = reduce(compose, CASCADE)
    states = [grammar.start]
    state_ids = {grammar.start: 0}
    table = []
    for state in states:
        transitions = []
        for symbol in Symbol:
            next_state, output = grammar.step(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            transitions.append(
                (state_ids[next_state], tuple(map(PATTERNS.index, output)))
            )
        table.append(transitions)
    return table
