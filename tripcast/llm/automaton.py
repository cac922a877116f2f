"""Regular expressions compiled into deterministic automata over bytes.

Patterns may use literals, `\\x20`-style escapes, character classes, groups,
`|`, `?`, `*`, `+` and `{m}`, `{m,}`, `{m,n}`.  Only ASCII characters may be
named; a negated class also takes every byte above them.  States come from subset construction and are
then merged by minimisation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ALL_BYTES = frozenset(range(256))


class _Parser:
    """Turns a pattern into nested tuples: ("set", bytes), ("cat", ...), ("or", ...), ("repeat", x, low, high)."""

    def __init__(self, pattern: str):
        self.text, self.at = pattern, 0

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        if self.at >= len(self.text):
            raise ValueError(f"pattern ends early: {self.text}")
        self.at += 1
        return self.text[self.at - 1]

    def parse(self) -> tuple:
        tree = self.choice()
        if self.peek():
            raise ValueError(f"unexpected {self.peek()!r} in {self.text}")
        return tree

    def choice(self) -> tuple:
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return options[0] if len(options) == 1 else ("or", *options)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeat(self.atom()))
        return ("cat", *parts)

    def repeat(self, item: tuple) -> tuple:
        while self.peek() and self.peek() in "?*+{":
            mark = self.take()
            if mark == "{":
                end = self.text.index("}", self.at)
                low, comma, high = self.text[self.at : end].partition(",")
                self.at = end + 1
                bounds = (int(low), int(high) if high else None if comma else int(low))
            else:
                bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}[mark]
            item = ("repeat", item, *bounds)
        return item

    def atom(self) -> tuple:
        c = self.take()
        if c == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            tree = self.choice()
            if self.take() != ")":
                raise ValueError(f"unclosed group in {self.text}")
            return tree
        if c == "[":
            return ("set", self.character_class())
        return ("set", ALL_BYTES - {10} if c == "." else frozenset([self.byte(c)]))

    def byte(self, c: str) -> int:
        if c == "\\":
            c = self.take()
            if c == "x":
                return int(self.take() + self.take(), 16)
            c = {"n": "\n", "r": "\r", "t": "\t"}.get(c, c)
        if ord(c) > 127:
            raise ValueError(f"only ASCII characters can be matched: {c!r}")
        return ord(c)

    def character_class(self) -> frozenset:
        negated = self.peek() == "^"
        if negated:
            self.take()
        found: set[int] = set()
        while (c := self.take()) != "]":
            low = high = self.byte(c)
            if self.peek() == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                self.take()
                high = self.byte(self.take())
            found.update(range(low, high + 1))
        return ALL_BYTES - found if negated else frozenset(found)


def _either_case(found: frozenset) -> frozenset:
    return found | {b ^ 32 for b in found if 65 <= b & ~32 <= 90}


def _reversed(tree: tuple) -> tuple:
    kind, *parts = tree
    if kind == "set":
        return tree
    if kind == "repeat":
        return ("repeat", _reversed(parts[0]), *parts[1:])
    return (kind, *(_reversed(x) for x in (parts[::-1] if kind == "cat" else parts)))


class _Nfa:
    """States with silent moves and one byte-set move each, built piece by piece."""

    def __init__(self):
        self.silent: list[list[int]] = []
        self.move: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.silent.append([])
        self.move.append(None)
        return len(self.silent) - 1

    def add(self, tree: tuple, begin: int, any_case: bool) -> int:
        """Attach `tree` after `begin` and return the state reached behind it."""
        kind, *parts = tree
        if kind == "set":
            end = self.state()
            step = self.state()
            self.silent[begin].append(step)
            self.move[step] = (_either_case(parts[0]) if any_case else parts[0], end)
            return end
        if kind == "cat":
            for part in parts:
                begin = self.add(part, begin, any_case)
            return begin
        if kind == "or":
            end = self.state()
            for part in parts:
                self.silent[self.add(part, begin, any_case)].append(end)
            return end
        item, low, high = parts
        for _ in range(low):
            begin = self.add(item, begin, any_case)
        if high is None:
            loop = self.state()
            self.silent[begin].append(loop)
            self.silent[self.add(item, loop, any_case)].append(loop)
            return loop
        end = self.state()
        self.silent[begin].append(end)
        for _ in range(high - low):
            begin = self.add(item, begin, any_case)
            self.silent[begin].append(end)
        return end

    def closure(self, states) -> frozenset:
        found, rest = set(states), list(states)
        while rest:
            for x in self.silent[rest.pop()]:
                if x not in found:
                    found.add(x)
                    rest.append(x)
        return frozenset(found)


@dataclass
class Automaton:
    """`table[state, byte]` is the next state; `accepts[state]` has bit k set where pattern k has matched.

    State 0 is the start.  `dead` is the state from which nothing can match, or -1.
    """

    table: np.ndarray
    accepts: np.ndarray
    dead: int


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One minimal automaton for all (pattern, either case) pairs.

    `anywhere` lets a match begin at any byte; `backwards` reads the text from its end.
    """
    nfa = _Nfa()
    start = nfa.state()
    final: dict[int, int] = {}
    for k, (pattern, any_case) in enumerate(patterns):
        tree = _Parser(pattern).parse()
        final[nfa.add(_reversed(tree) if backwards else tree, start, any_case)] = 1 << k
    groups = _alike_bytes([m[0] for m in nfa.move if m])
    sample = [int(np.argmax(groups == g)) for g in range(groups.max() + 1)]

    first = nfa.closure([start])
    number, rows, accepts, rest = {first: 0}, [], [], [first]
    for states in rest:
        accepts.append(sum({final[s] for s in states if s in final}))
        row = []
        for byte in sample:
            after = {m[1] for s in states if (m := nfa.move[s]) and byte in m[0]}
            after = nfa.closure(after | {start} if anywhere else after)
            if after not in number:
                number[after] = len(rest)
                rest.append(after)
            row.append(number[after])
        rows.append(row)
    table, marks = _minimise(np.array(rows), np.array(accepts))
    stuck = np.flatnonzero((marks == 0) & (table == np.arange(len(table))[:, None]).all(axis=1))
    return Automaton(table[:, groups], marks, int(stuck[0]) if len(stuck) else -1)


def _alike_bytes(sets: list[frozenset]) -> np.ndarray:
    """A group number for each byte; bytes in the same sets share one."""
    member = np.zeros((256, len(sets) + 1), dtype=bool)
    for k, found in enumerate(sets):
        member[list(found), k] = True
    return np.unique(member, axis=0, return_inverse=True)[1].reshape(-1)


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text tells apart; state 0 stays first."""
    block = np.unique(accepts, return_inverse=True)[1].reshape(-1)
    while True:
        finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    _, first, block = np.unique(block, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    keep = first[order]
    return rank[block.reshape(-1)[table[keep]]], accepts[keep]
