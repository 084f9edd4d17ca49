"""Boundaries of pre-tokens without regular expressions.

Byte-level vocabularies are applied to pre-tokens: contractions such as
``'re``, runs of letters, of digits or of other characters, each with the one
space before it, and the white space left over.  Whether a character begins a
pre-token follows from a small automaton over character classes.

Every character is a function from the state before it to the state after it.
Composing functions is associative, so the states of a whole batch are found
by a scan that joins ever longer stretches, for all positions at once.  The
automaton forgets its past within a few characters.  Then all functions are
constant and the scan ends, as a rule after two or three steps.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Character classes; the last two are set where a contraction begins.
LETTER, DIGIT, OTHER, INNER_SPACE, LAST_SPACE, LAST_BLANK, SHORT, LONG = range(8)
# States: inside a run of each kind, a space that joins what follows, one or
# two characters of a contraction left, and the end of a pre-token.
IN_LETTERS, IN_DIGITS, IN_OTHER, IN_SPACE, JOINING, ONE_LEFT, TWO_LEFT, ENDED = range(8)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """State after a character and whether it begins a pre-token."""
    if state in (ONE_LEFT, TWO_LEFT):
        return (ENDED if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT, LONG):
        if state in (IN_OTHER, JOINING):
            return IN_OTHER, False
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == INNER_SPACE:
        return IN_SPACE, state != IN_SPACE
    if symbol in (LAST_SPACE, LAST_BLANK):
        return (JOINING if symbol == LAST_SPACE else ENDED), True
    # The classes and the states of their runs have the same numbers.
    return symbol, state not in (symbol, JOINING)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of every character; table of composed functions; the constant
    value of each function (or -1); whether a symbol begins a pre-token."""
    kinds = {"L": LETTER, "N": DIGIT}
    classes = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8
    )
    classes[WHITE_SPACE] = INNER_SPACE
    begins = np.array([[_step(state, symbol)[1] for symbol in range(8)] for state in range(8)])
    # Functions 0 to 7 are the symbols, 8 to 15 the same after the start of a text.
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(8)]
    functions += [(_step(ENDED, symbol)[0],) * 8 for symbol in range(8)]
    index: dict[tuple[int, ...], int] = {}
    for number, f in enumerate(functions):
        index.setdefault(f, number)
    composed: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):
        for first in range(len(functions)):
            for a, b in ((first, done), (done, first)):
                joined = tuple(functions[b][functions[a][state]] for state in range(8))
                if joined not in index:
                    index[joined] = len(functions)
                    functions.append(joined)
                composed[b, a] = index[joined]
        done += 1
    table = np.zeros((len(functions), len(functions)), np.uint8 if len(functions) <= 256 else np.uint16)
    for (b, a), joined in composed.items():
        table[b, a] = joined
    constant = np.array([f[0] if len(set(f)) == 1 else -1 for f in functions], np.int8)
    return classes, table, constant, begins


def pretoken_starts(text: str, text_starts: np.ndarray) -> np.ndarray:
    """Positions in ``text`` at which pre-tokens begin.

    ``text`` holds one text after the other, and ``text_starts`` the positions
    of their first characters; no pre-token crosses into the next text."""
    classes, table, constant, begins = _tables()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    if not n:
        return np.empty(0, np.int64)
    starts = text_starts[text_starts < n]
    symbols = classes[points]

    # White space before a character of another kind ends its run.
    white = symbols == INNER_SPACE
    last = white.copy()
    last[:-1] &= ~white[1:]
    last[-1] = False
    last[starts[starts > 0] - 1] = False
    symbols[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)

    marks = np.flatnonzero(points == ord("'"))
    if len(marks):
        padded = np.concatenate([points, np.zeros(2, np.uint32)])
        ends = np.append(starts, n)[np.searchsorted(starts, marks, side="right")]
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, [ord(c) for c in SHORT_ENDINGS]) & (marks + 1 < ends)
        long = np.zeros(len(marks), bool)
        for a, b in LONG_ENDINGS:
            long |= (one == ord(a)) & (two == ord(b)) & (marks + 2 < ends)
        symbols[marks[short]] = SHORT
        symbols[marks[long]] = LONG

    scan = symbols.astype(table.dtype)
    scan[starts] += 8
    reach = 1
    while reach < n and (constant[scan] < 0).any():
        scan[reach:] = table[scan[reach:], scan[:-reach]]
        reach *= 2
    before = np.full(n, ENDED, np.int8)
    before[1:] = constant[scan[:-1]]
    before[starts] = ENDED
    return np.flatnonzero(begins[before, symbols])
