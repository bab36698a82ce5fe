"""The cheapest repair of a sequence of messages, solved for many sequences at a time.

A repaired conversation is empty, or starts with an optional system message and goes on with
turns of user and assistant.  Going through its messages one is always in one of four states,
so what a message can cost is a small table: from each state to each state the least cost and
the edits for it.  Two tables in a row combine to one.  Sequences repeat each other, so they are
first written in a common grammar: the most frequent pair of neighbours gets a symbol of its
own, again and again.  Each symbol's table is then worked out once, from those of its two parts.
"""

from __future__ import annotations

import heapq

ROLES = "sua"  # the initials that count; any other role is the class after them
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3  # a message's fault; 0 is none
SYMBOLS = "ABCDEFGHIJKLMNOP"  # by class of role and fault: four symbols for each class
STATES = 4  # at the start, after a system message, after a user's, after an assistant's
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
REROLE, DELETE, INSERT, CLOSE = 3, 4, 3, 3  # costs; the last one is for keeping a truncated text
LEGAL = {"su", "ua", "au"}


class Rope:
    """A text made of two others that it shares, joined once it is read."""

    __slots__ = ("_left", "_right", "_text")

    def __init__(self, text: str | None = None, left: Rope | None = None, right: Rope | None = None) -> None:
        self._text, self._left, self._right = text, left, right

    def __str__(self) -> str:
        if self._text is None:
            parts, todo = [], [self]
            while todo:
                rope = todo.pop()
                if rope._text is None:
                    todo += (rope._right, rope._left)
                else:
                    parts.append(rope._text)
            self._text = "".join(parts)
            self._left = self._right = None
        return self._text


#: For each pair of states, the one before and the one after: the least cost and its edits.
Table = list[tuple[int, Rope] | None]


def _better(one: tuple[int, Rope] | None, cost: int, edits: Rope) -> tuple[int, Rope]:
    if one is None or cost < one[0] or cost == one[0] and str(edits) < str(one[1]):
        return cost, edits
    return one


def combine(first: Table, second: Table) -> Table:
    """The table of what ``first`` stands for followed by what ``second`` stands for."""
    found: Table = [None] * STATES ** 2
    for start in range(STATES):
        for between in range(STATES):
            if (a := first[start * STATES + between]) is not None:
                for end in range(STATES):
                    if (b := second[between * STATES + end]) is not None:
                        at = start * STATES + end
                        cost = a[0] + b[0]
                        if found[at] is None or cost <= found[at][0]:
                            found[at] = _better(found[at], cost, Rope(None, a[1], b[1]))
    return found


def _insertions() -> Table:
    """Messages that are put in: none, one or two lead from any state to any that can follow."""
    found: Table = [None] * STATES ** 2
    for start in range(STATES):
        state = start
        for n in range(3):
            at = start * STATES + state
            found[at] = _better(found[at], INSERT * n, Rope("I" * n))
            state = AFTER[state, "a" if state == 2 else "u"]
    return found


INSERTIONS = _insertions()


def _message(symbol: int) -> Table:
    """The table of one message, with what is put in before it."""
    role, fault = divmod(symbol, 4)
    found: Table = [None] * STATES ** 2
    for state in range(STATES):
        found[state * STATES + state] = DELETE, Rope("D")
        if fault not in (BLANK, DUPLICATE):
            close = CLOSE if fault == TRUNCATED else 0
            for initial, cost, edit in [(ROLES[role:role + 1], 0, "K"), ("u", REROLE, "R"), ("a", REROLE, "R")]:
                if (state, initial) in AFTER:
                    at = state * STATES + AFTER[state, initial]
                    found[at] = _better(found[at], cost + close, Rope(edit))
    return combine(INSERTIONS, found)


def pair_grammar(sequences: list[str]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Rules ``(left, right)`` for new symbols, and the sequences written with them.

    Symbols are places in ``SYMBOLS``, then rules in order.  No pair of neighbours is left that
    occurs twice."""
    held: list[int] = []
    for s in sequences:
        held += [*map(SYMBOLS.index, s), -1]
    before, after = list(range(-1, len(held) - 1)), list(range(1, len(held) + 1))
    places: dict[tuple[int, int], set[int]] = {}
    for i, pair in enumerate(zip(held, held[1:])):
        if -1 not in pair:
            places.setdefault(pair, set()).add(i)
    heap = [(-len(at), pair) for pair, at in places.items()]
    heapq.heapify(heap)
    rules: list[tuple[int, int]] = []
    while heap:
        count, pair = heapq.heappop(heap)
        found = places.get(pair, ())
        if len(found) < 2 or len(found) != -count:
            continue  # changed since; its later count is in the heap as well
        del places[pair]
        symbol, touched = len(SYMBOLS) + len(rules), set()
        rules.append(pair)
        for i in sorted(found):
            j = after[i]
            if (held[i], held[j]) != pair:
                continue  # overlapped the one before
            left, right = before[i], after[j]
            for old, at in (((held[left], pair[0]), left), ((pair[1], held[right]), j)):
                if old in places:
                    places[old].discard(at)
                    touched.add(old)
            held[i], held[j], after[i], before[right] = symbol, -2, right, i
            for new, at in (((held[left], symbol), left), ((symbol, held[right]), i)):
                if at >= 0 and min(new) >= 0:
                    places.setdefault(new, set()).add(at)
                    touched.add(new)
        for changed in touched:
            heapq.heappush(heap, (-len(places.get(changed, ())), changed))
    written: list[list[int]] = [[]]
    at = 0
    while at < len(held):
        if held[at] == -1:
            written.append([])
        else:
            written[-1].append(held[at])
        at = after[at]
    return rules, written[:-1]


MESSAGES = [_message(s) for s in range(len(SYMBOLS))]
NOTHING: Table = [(0, Rope("")) if a == b else None for a in range(STATES) for b in range(STATES)]


def tables(sequences: list[str]) -> dict[str, Table]:
    """The table of each sequence."""
    different = sorted(set(sequences))
    rules, written = pair_grammar(different)
    known = list(MESSAGES)
    for left, right in rules:
        known.append(combine(known[left], known[right]))
    found = {}
    for text, symbols in zip(different, written):
        table = known[symbols[0]] if symbols else NOTHING
        for s in symbols[1:]:
            table = combine(table, known[s])
        found[text] = table
    return found


def illegal_neighbours(sequence: str) -> int:
    """How many neighbours have roles that may not follow each other."""
    roles = [(ROLES + "?")[SYMBOLS.index(s) // 4] for s in sequence]
    return sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
