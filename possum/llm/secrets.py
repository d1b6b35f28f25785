"""Secrets in texts: fixed patterns, and formats learned from what they find.

The values that the patterns catch are labelled credentials. From them one
probabilistic automaton is inferred for each kind: their prefix tree is built
and states whose continuations are statistically alike are merged. Every run of
credential characters is then scored by how likely its format is, if it is as long
as the shortest credential. Only plain words and numbers, alone or joined as in a
date or a file name, are left out: by its format, no automaton can tell a key of
letters from a word.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.session import pass_small_batches

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "format")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words (camel case included) and numbers, joined by separators.
PLAIN = re.compile(r"(?:(?:[a-z]?(?:[A-Z]?+[a-z]{2,}+)++|[A-Za-z]|[A-Z]++|[0-9]++)(?:[+/_.=-]++|$)|^[+/_.=-]++)++")
#: Formats whose verdict a task remembers at a time.
REMEMBERED = 100_000

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"
REDACTED = "[secret]"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, index of kind, end, credential)`` of every match of the fixed patterns."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return found


def symbols(value: str) -> str:
    """The format of a value: digits and letters by group, other characters as they are."""
    return value.translate(FORMAT)


FORMAT = str.maketrans(
    {c: "9" for c in "0123456789"} | {c: "a" for c in "abcdef"} | {c: "z" for c in "ghijklmnopqrstuvwxyz"}
    | {c: "A" for c in "ABCDEF"} | {c: "Z" for c in "GHIJKLMNOPQRSTUVWXYZ"}
)


class FormatAutomaton:
    """A probabilistic automaton over formats, inferred from example values.

    ``confidence`` is the error probability of the Hoeffding bound by which two
    states count as different. ``least`` is the score that all but a hundredth
    of the examples reach, ``shortest`` the length of the shortest one.
    """

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[int] = [0]  # examples that pass through a state
        self.ends: list[int] = [0]
        formats = [symbols(x) for x in examples]
        for example in formats:
            self._add(example)
        self._merge_states()
        scores = sorted(self.score(x) for x in examples)
        self.least = scores[len(scores) // 100] if scores else math.inf
        self.shortest = min(map(len, examples), default=0)

    def _add(self, example: str) -> None:
        state = 0
        self.seen[0] += 1
        for symbol in example:
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.seen.append(0)
                self.ends.append(0)
            state = self.next[state][symbol]
            self.seen[state] += 1
        self.ends[state] += 1

    def _differ(self, a: int, b: int, n_a: int, n_b: int) -> bool:
        return abs(a / n_a - b / n_b) > self.bound * (n_a**-0.5 + n_b**-0.5)

    def _alike(self, left: int, right: int) -> bool:
        """Whether both states, and all that follow them, continue with like frequencies."""
        pairs = [(left, right)]
        while pairs:
            a, b = pairs.pop()
            n_a, n_b = self.seen[a], self.seen[b]
            if self._differ(self.ends[a], self.ends[b], n_a, n_b):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                to_a, to_b = self.next[a].get(symbol), self.next[b].get(symbol)
                if self._differ(self.steps[a][symbol], self.steps[b][symbol], n_a, n_b):
                    return False
                if to_a is not None and to_b is not None:
                    pairs.append((to_a, to_b))
        return True

    def _merge_states(self) -> None:
        """Settle states from the root on; a new one joins the first settled state that is like it."""
        self.steps = [defaultdict(int, {s: self.seen[t] for s, t in out.items()}) for out in self.next]
        settled = {0: None}  # in the order in which they were settled
        while edge := next(((x, s) for x in settled for s in sorted(self.next[x]) if self.next[x][s] not in settled), None):
            state = self.next[edge[0]][edge[1]]
            like = next((x for x in settled if self._alike(x, state)), None)
            if like is None:
                settled[state] = None
            else:
                self.next[edge[0]][edge[1]] = like
                self._fold(like, state)

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton at ``into``."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for symbol, to in self.next[b].items():
                self.steps[a][symbol] += self.steps[b][symbol]
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], to))
                else:
                    self.next[a][symbol] = to

    def score(self, value: str) -> float:
        """Mean log probability of a symbol of the value's format, its end included."""
        return self.format_score(symbols(value))

    def format_score(self, format_: str) -> float:
        state, total = 0, 0.0
        for symbol in format_:
            if symbol not in self.next[state]:
                return -math.inf
            total += math.log(self.steps[state][symbol] / self.seen[state])
            state = self.next[state][symbol]
        if not self.ends[state]:
            return -math.inf
        return (total + math.log(self.ends[state] / self.seen[state])) / (len(format_) + 1)


def labelled_credentials(docs: DataFrame, text: str, per_kind: int, longest: int = 200) -> dict[str, list[str]]:
    """Up to ``per_kind`` different values of each kind of pattern, chosen by hash from all texts.

    Values over ``longest`` characters are found like any other but teach no format.
    """

    @F.arrow_udf("array<struct<kind:string,value:string>>")
    def values(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "value": v} for _, k, _, v in pattern_spans(x) if len(v) <= longest] for x in (t or "" for t in texts.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()})))

    found = docs.select(F.explode(values(F.col(text))).alias("found")).select("found.*").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    learned: dict[str, list[str]] = defaultdict(list)
    for row in found.withColumn("place", place).where(F.col("place") <= per_kind).collect():
        learned[row.kind].append(row.value)
    return {kind: sorted(values) for kind, values in learned.items()}


def span_finder(automata: dict[str, FormatAutomaton]) -> Callable[[str], list[dict]]:
    """A function that lists the spans of secrets in a text by start, then kind.

    A run inside a pattern's span adds nothing to it and is not scored.
    """
    shortest = min((a.shortest for a in automata.values()), default=0)
    candidate = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % shortest)
    verdicts: dict[str, bool] = {}

    def likely(value: str) -> bool:
        format_ = symbols(value)
        if format_ not in verdicts:
            if len(verdicts) >= REMEMBERED:
                verdicts.clear()
            verdicts[format_] = any(a.format_score(format_) >= a.least for a in automata.values())
        return verdicts[format_]

    def spans(whole: str) -> list[dict]:
        found = sorted(pattern_spans(whole))
        learned, passed, reach = [], 0, 0  # patterns that start up to here, and how far they reach
        for m in candidate.finditer(whole) if automata else ():
            while passed < len(found) and found[passed][0] <= m.start():
                reach = max(reach, found[passed][2])
                passed += 1
            if reach < m.end() and not PLAIN.fullmatch(m[0]) and likely(m[0]):
                learned.append((m.start(), 3, m.end(), m[0]))
        return [{"kind": KINDS[k], "start": start, "end": end} for start, k, end, _ in sorted(found + learned)]

    return spans


def find_secrets(text: Column, automata: dict[str, FormatAutomaton]) -> Column:
    """Spans of secrets in each text by start, then kind: code points, end exclusive. Null and empty texts have none."""
    spans = span_finder(automata)

    @F.arrow_udf(SPANS_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        type_ = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
        for texts in batches:
            yield pa.array([spans(x.as_py() or "") for x in texts], type_)

    return search(text)


def learn_formats(docs: DataFrame, text: str = "text", per_kind: int = 1000) -> dict[str, FormatAutomaton]:
    """An automaton for each kind of credential that the patterns find in the texts."""
    pass_small_batches(docs.sparkSession)
    return {kind: FormatAutomaton(values) for kind, values in labelled_credentials(docs, text, per_kind).items()}


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(whole: str, found: list[dict]) -> str:
    """The text with ``[secret]`` in place of each run of overlapping spans, which come sorted by start."""
    kept, at = [], 0
    for span in found:
        if span["start"] >= at:
            kept += [whole[at:span["start"]], REDACTED]
        at = max(at, span["end"])
    return "".join(kept) + whole[at:]


def redact(text: Column, spans: Column) -> Column:
    """Each text as ``masked`` by its spans."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array((masked(x.as_py(), y.as_py()) if x.is_valid and y.is_valid else x.as_py() for x, y in zip(texts, found)), pa.string())

    return F.when(F.size(spans) > 0, mask(text, spans)).otherwise(text)


def redact_secrets(text: Column, automata: dict[str, FormatAutomaton]) -> Column:
    """``redact`` with the spans of ``find_secrets``; texts pass through one Python worker, not two."""
    spans = span_finder(automata)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array((masked(x, spans(x)) if x else x for x in (t.as_py() for t in texts)), pa.string())

    return mask(text)
