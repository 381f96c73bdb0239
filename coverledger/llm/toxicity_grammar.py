"""Grammar for abusive clauses, defined as the composition of five small transducers.

The first three detect abuse and threats. The last two down-weight matches in negated or reported
speech. Each transducer resets to its initial state at the end of a line.
"""

from enum import IntEnum
from functools import reduce

from coverledger.llm.transducer import Arc, Transducer


class Symbol(IntEnum):
    """Token classes for words and punctuation. The last three are emitted by the grammar."""

    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    VIOLENCE = 4
    TARGET = 5
    NEGATOR = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    CLAUSE_END = 10
    LINE_END = 11
    MENACE = 12
    ABUSE = 13
    THREAT = 14


# Punctuation and words for each token class. The words cover English, German, French and Spanish.
PUNCTUATION = {
    Symbol.QUOTE: '"“”„«»',
    Symbol.PAUSE: ",:",
    Symbol.CLAUSE_END: ".!?;",
    Symbol.LINE_END: "\n",
}
WORDS = {
    Symbol.INTENSIFIER: "absolute complete damn total utter verdammter totaler sale maldito",
    Symbol.INTENT: "will ll shall going gonna want werde werden vais allons voy vamos",
    Symbol.VIOLENCE: (
        "kill murder hurt shoot stab strangle punch töten umbringen erschießen"
        " tuer frapper étrangler matar golpear"
    ),
    Symbol.TARGET: "you your yourself him her them du dich euch tu te toi vous tú eres usted",
    Symbol.NEGATOR: "not no never nobody nicht kein keine nie niemals ne pas jamais nunca jamás",
    Symbol.REPORT: (
        "said says wrote called claimed shouted told quoted according"
        " sagte schrieb nannte dit écrit selon dijo escribió llamó según"
    ),
    Symbol.CLAUSE_END: "but however aber sondern mais pero sino",
}
# Seed insults that need no training examples. All others are learned from labelled documents.
COMMON_INSULTS = (
    "idiot idiots moron morons imbecile stupid jerk bastard"
    " dummkopf trottel vollidiot crétin imbécile abruti idiota imbécil estúpido"
)

_PILED_UP = 1.25
_ADDRESSED = 2.0
_THREATENED = 3.0
_DENIED, _REPORTED = 0.1, 0.2
# Number of subsequent tokens affected by an intent, target or negator.
_CONTEXT_WINDOW = 4

_END_SYMBOLS = (Symbol.CLAUSE_END, Symbol.LINE_END)
_MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)


def insult(primed: bool, symbol: int) -> Arc:
    """Tag insults as ``ABUSE``, weighted higher directly after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, _PILED_UP if primed else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def threat(intended: int, symbol: int) -> Arc:
    """Tag violence as ``MENACE`` only after an intent word: "will kill", not "kill the process"."""
    if symbol == Symbol.INTENT:
        return _CONTEXT_WINDOW, symbol, 1.0
    if symbol == Symbol.VIOLENCE and intended:
        return 0, Symbol.MENACE, 1.0
    return _decrement_window(intended, symbol), symbol, 1.0


def target(state: tuple[int, int], symbol: int) -> Arc:
    """Emit ``THREAT`` for a ``MENACE`` near a target, and up-weight abuse that follows a target."""
    target_window, menace_window = state
    if symbol == Symbol.TARGET:
        return (
            ((_CONTEXT_WINDOW, 0), Symbol.THREAT, _THREATENED)
            if menace_window
            else ((_CONTEXT_WINDOW, 0), symbol, 1.0)
        )
    if symbol == Symbol.MENACE:
        follows_target = target_window == _CONTEXT_WINDOW
        return (
            ((0, 0), Symbol.THREAT, _THREATENED)
            if follows_target
            else ((0, _CONTEXT_WINDOW - 1), symbol, 1.0)
        )
    weight = _ADDRESSED if symbol == Symbol.ABUSE and target_window else 1.0
    return (
        (
            _decrement_window(target_window, symbol),
            _decrement_window(menace_window, symbol),
        ),
        symbol,
        weight,
    )


def negation(denied: int, symbol: int) -> Arc:
    """Down-weight matches in the window after a negator. A comma or colon ends the window early."""
    if symbol == Symbol.NEGATOR:
        return _CONTEXT_WINDOW, symbol, 1.0
    remaining = 0 if symbol == Symbol.PAUSE else _decrement_window(denied, symbol)
    return remaining, symbol, _DENIED if denied and symbol in _MATCH_SYMBOLS else 1.0


def reported_speech(state: tuple[bool, bool], symbol: int) -> Arc:
    """Down-weight matches inside quotation marks or after a reporting verb in the same clause."""
    in_report, in_quote = state
    in_report = symbol == Symbol.REPORT or (in_report and symbol not in _END_SYMBOLS)
    in_quote = symbol != Symbol.LINE_END and in_quote != (symbol == Symbol.QUOTE)
    return (
        (in_report, in_quote),
        symbol,
        _REPORTED if any(state) and symbol in _MATCH_SYMBOLS else 1.0,
    )


def parts() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    initial_states = {
        insult: False,
        threat: 0,
        target: (0, 0),
        negation: 0,
        reported_speech: (False, False),
    }
    return [
        Transducer.of(transition, state, len(Symbol))
        for transition, state in initial_states.items()
    ]


def compose_grammar() -> Transducer:
    """Compose the five transducers into one that runs in a single pass."""
    return reduce(Transducer.then, parts())


def _decrement_window(remaining: int, symbol: int) -> int:
    return 0 if symbol in _END_SYMBOLS else max(remaining - 1, 0)
