"""Credentials in text, found by one automaton that holds every rule.

All rules are compiled into a single backwards automaton.  One pass over the
bytes of a text, from its end, marks each position where some rule can match
and says which rules.  From a marked position a small forward automaton of that
rule finds the longest match.  Matches of one rule never overlap: after a match
the search goes on behind it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, count
from operator import getitem, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.automaton import Automaton, compile_patterns

SPANS = "array<struct<start: bigint, rule: int, kind: string, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match of `pattern` counts only if `keep` matches the same span (None: always).

    The two differ where a match that is too short still uses up its text.
    """

    kind: str
    pattern: str
    keep: str | None = None
    either_case: bool = False


_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]"""
#: Values assigned to telling names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}", either_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Private key headers, signed web tokens and tokens of code hosts.
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+"),
    Rule("host_token", "gh[pousr]_[A-Za-z0-9]+", "gh[pousr]_[A-Za-z0-9]{36,}"),
)
ALL_RULES = BASE_RULES + MORE_RULES


def _linked_rows(automaton: Automaton) -> list[list]:
    """States as lists: item `byte` is the next state's list, item 256 the mask of rules that match here."""
    rows: list[list] = [[] for _ in automaton.table]
    for row, after, mask in zip(rows, automaton.table.tolist(), automaton.accepts.tolist()):
        row.extend(rows[k] for k in after)
        row.append(mask)
    return rows


class Scanner:
    """Finds the spans of every rule in a text."""

    def __init__(self, rules: Sequence[Rule] = ALL_RULES):
        self.rules = tuple(rules)
        self.marks = compile_patterns([(r.pattern, r.either_case) for r in rules], anywhere=True, backwards=True)
        self.longest = [compile_patterns([(r.pattern, r.either_case)]) for r in rules]
        self.keep = [compile_patterns([(r.keep, r.either_case)]) if r.keep else None for r in rules]

    def prepare(self) -> None:
        """Link the states; done once in each task, since linked states can't be sent."""
        self.start = _linked_rows(self.marks)[0]

    def spans(self, text: str) -> list[tuple[int, int, str, int]]:
        """(start, rule number, kind, end) in code points, sorted by start and then rule."""
        data = text.encode()
        states = accumulate(reversed(data), getitem, initial=self.start)
        next(states)
        before = list(compress(count(), map(itemgetter(256), states)))
        if not before:
            return []
        starts = [len(data) - 1 - k for k in reversed(before)]
        found = []
        for number, rule in enumerate(self.rules):
            free = 0
            for start in starts:
                if start < free:
                    continue
                end = _longest_match(self.longest[number], data, start)
                if end > start:
                    free = end
                    if self.keep[number] is None or _longest_match(self.keep[number], data, start, end) == end:
                        found.append((start, number, rule.kind, end))
        return _in_code_points(data, sorted(found))


def _longest_match(automaton: Automaton, data: bytes, start: int, stop: int | None = None) -> int:
    """End of the longest match that begins at `start`, or -1."""
    state, end = 0, -1
    for k in range(start, len(data) if stop is None else stop):
        state = automaton.table[state, data[k]]
        if state == automaton.dead:
            break
        if automaton.accepts[state]:
            end = k + 1
    return end


def _in_code_points(data: bytes, found: list[tuple]) -> list[tuple]:
    """The same spans with byte offsets turned into character offsets, reading the text once."""
    at: dict[int, int] = {}
    byte = characters = 0
    for edge in sorted({x for start, _, _, end in found for x in (start, end)}):
        characters += len(data[byte:edge].decode())
        byte, at[edge] = edge, characters
    return [(at[start], number, kind, at[end]) for start, number, kind, end in found]


def secret_spans(text: Column, rules: Sequence[Rule] = ALL_RULES) -> Column:
    """All secrets of a text column, as an array of (start, rule, kind, end); null and empty texts have none."""
    scanner = Scanner(rules)

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner.prepare()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("rule", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))
        names = ("start", "rule", "kind", "end")
        for batch in batches:
            found = (scanner.spans(x.as_py() or "") for x in batch)
            yield pa.array([[dict(zip(names, span)) for span in spans] for spans in found], type=kind)

    return scan(text)


def joined_spans(spans: Column) -> Column:
    """Spans as one line of text, `kind:start:end` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, rules: Sequence[Rule] = ALL_RULES, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in `text` replaced by `mask`; touching spans share one mask.

    Null texts stay null.
    """
    begin = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def part(start: Column, end: Column) -> Column:
        return F.substring(F.col("text"), (start + 1).cast("int"), (end - start).cast("int"))

    def step(state: Column, span: Column) -> Column:
        # A span that starts inside an earlier one only moves that one's end.
        fresh = F.concat(state["done"], part(state["at"], span["start"]), F.lit(mask))
        apart = (span["start"] > state["at"]) | (state["at"] == 0)
        return F.struct(
            F.when(apart, fresh).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    clean = F.aggregate("_spans", begin, step, lambda s: F.concat(s["done"], part(s["at"], F.length("text"))))
    return docs.withColumn("_spans", secret_spans(F.col("text"), rules)).withColumn("text", clean).drop("_spans")
