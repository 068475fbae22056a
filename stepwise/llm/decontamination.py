"""Find and remove benchmark passages in documents with a generalised suffix automaton.

The automaton holds every run of words of every benchmark item. Streaming a document's
words through it gives, at each word, the longest run ending there that occurs in an
item. A run of at least ``window`` words marks its words as hit; an item shorter than
the window marks a document only where it occurs whole.

Before streaming, a vectorised test keeps only stretches in which every pair of
neighbouring words occurs in some item. No match can leave such a stretch, so nothing
is lost and ordinary text never reaches the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.storage import free_name, saved
from stepwise.llm.words import LETTERS_DIGITS, Words, blocks, combine, words

#: Characters of benchmark text in one automaton; more items are split over several.
AUTOMATON_CHARS = 8_000_000


@dataclass
class SuffixAutomaton:
    """All runs of tokens of a set of sequences; states are numbered, 0 is the empty run."""

    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.moves) - 1

    def _split(self, state: int, token: int, target: int) -> int:
        """Give the shorter runs that ``token`` reaches from ``state`` a state of their own."""
        copy = self._state(self.length[state] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, token: int) -> int:
        target = self.moves[last].get(token)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, token, target)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new
            state = self.link[state]
        if state >= 0:
            target = self.moves[state][token]
            same = self.length[target] == self.length[state] + 1
            self.link[new] = target if same else self._split(state, token, target)
        return new

    def add(self, sequence: list[int]) -> None:
        last = 0
        for token in sequence:
            last = self._append(last, token)

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """The state and the length of the longest known run that ends at each token."""
        state = size = 0
        for token in sequence:
            while state and token not in self.moves[state]:
                state = self.link[state]
                size = self.length[state]
            if token in self.moves[state]:
                state, size = self.moves[state][token], size + 1
            yield state, size

    def suffix_state(self, state: int, size: int) -> int:
        """The state of the last ``size`` tokens of the runs in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state


class BenchmarkIndex:
    """Benchmark items as an automaton, with the items of every window."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = 10):
        self.automaton = SuffixAutomaton()
        texts: list[list[int]] = []
        for block in blocks(pa.array([text for _, text in items], pa.large_string())):
            found = words(block, LETTERS_DIGITS)
            texts += [found.hashes[a:b].tolist() for a, b in zip(found.bounds, found.bounds[1:])]
        for text in texts:
            self.automaton.add(text)
        # State of a window's words and window size -> ids of the items that have it.
        self.owners: dict[tuple[int, int], set[str]] = {}
        for (item, _), text in zip(items, texts):
            size = min(window, len(text))
            for at, (state, _) in enumerate(self.automaton.matches(text)):
                if size and at + 1 >= size:
                    owners = self.owners.setdefault((self.automaton.suffix_state(state, size), size), set())
                    owners |= {item} - {None}
        self.sizes = sorted({size for _, size in self.owners}, reverse=True)
        tokens = [np.array(t, dtype=np.uint64) for t in texts if t]
        self.vocabulary = np.unique(np.concatenate(tokens)) if tokens else np.zeros(0, np.uint64)
        pairs = [combine([t[:-1], t[1:]]) for t in tokens if len(t) > 1]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)

    def stretches(self, found: Words) -> Iterator[tuple[int, int]]:
        """Word ranges inside one row whose neighbouring words all stand together in some item."""
        h = found.hashes
        if not len(h) or not self.sizes:
            return
        known = _contains(self.vocabulary, h)
        joined = np.zeros(len(h), dtype=bool)
        both = np.flatnonzero(known[1:] & known[:-1]) + 1
        joined[both] = _contains(self.pairs, combine([h[both - 1], h[both]]))
        joined[found.bounds[:-1][found.bounds[:-1] < len(h)]] = False
        starts = np.flatnonzero(known & ~joined)
        ends = np.flatnonzero(known & ~np.append(joined[1:], False)) + 1
        long = ends - starts >= self.sizes[-1]
        yield from zip(starts[long].tolist(), ends[long].tolist())

    def hits(self, tokens: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every window that occurs in ``tokens``."""
        for at, (state, size) in enumerate(self.automaton.matches(tokens), 1):
            for wanted in self.sizes:
                if wanted <= size:
                    owners = self.owners.get((self.automaton.suffix_state(state, wanted), wanted))
                    if owners is not None:
                        yield at - wanted, at, owners


def _contains(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _spans(marked: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.astype(np.int8), [0]))))
    yield from zip(edges[::2].tolist(), edges[1::2].tolist())


def _mark(index: BenchmarkIndex, found: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words are inside a window, and the items of each row that has any."""
    marked = np.zeros(len(found.hashes), dtype=bool)
    owners: dict[int, set[str]] = {}
    for start, end in index.stretches(found):
        row = int(np.searchsorted(found.bounds, start, side="right")) - 1
        for a, b, of in index.hits(found.hashes[start:end].tolist()):
            marked[start + a:start + b] = True
            owners.setdefault(row, set()).update(of)
    return marked, owners


def _find(batch: pa.RecordBatch, index: BenchmarkIndex) -> pa.RecordBatch:
    """Add one index's findings to the spans and items that earlier indexes found."""
    n_words, spans, items = [], batch["spans"].to_pylist(), batch["items"].to_pylist()
    for block in blocks(batch["text"]):
        found = words(block, LETTERS_DIGITS)
        n_words.append(np.diff(found.bounds))
        marked, owners = _mark(index, found)
        for row, names in owners.items():
            inside = marked[found.bounds[row]:found.bounds[row + 1]]
            at = block.first_row + row
            for span in spans[at]:
                inside[span["first"]:span["last"] + 1] = True
            spans[at] = [{"first": i, "last": j - 1} for i, j in _spans(inside)]
            items[at] = sorted({*items[at], *names})
    columns = {name: batch[name] for name in batch.schema.names} | {
        "n_words": pa.array(np.concatenate(n_words) if n_words else np.zeros(0, np.int64), pa.int64()),
        "spans": pa.array(spans, batch.schema.field("spans").type), "items": pa.array(items, pa.list_(pa.string()))}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _cut(text: bytes, index: BenchmarkIndex) -> tuple[bytes, int]:
    """Take out marked stretches until none is left; also the number of words taken out."""
    taken = 0
    while True:
        [block] = blocks(pa.array([text.decode()], pa.large_string()))
        found = words(block, LETTERS_DIGITS)
        marked, _ = _mark(index, found)
        if not marked.any():
            return text, taken
        taken += int(marked.sum())
        kept, at = [], 0
        for first, end in _spans(marked):
            kept.append(text[at:found.starts[first]])
            at = int(found.ends[end - 1])
        text = b"".join([*kept, text[at:]])


def _clean(batch: pa.RecordBatch, index: BenchmarkIndex, text: str) -> tuple[pa.RecordBatch, np.ndarray]:
    """Cut one index's passages out of the texts; also the number of words taken out of each."""
    taken = np.zeros(len(batch), dtype=np.int64)
    changed, cut_texts = np.zeros(len(batch), dtype=bool), []
    for block in blocks(batch[text]):
        for row in sorted(_mark(index, words(block, LETTERS_DIGITS))[1]):
            cut, n = _cut(block.data[block.offsets[row]:block.offsets[row + 1]].tobytes(), index)
            changed[block.first_row + row], taken[block.first_row + row] = True, n
            cut_texts.append(cut.decode())
    if cut_texts:
        place = batch.schema.get_field_index(text)
        column = pc.replace_with_mask(batch[text], pa.array(changed), pa.array(cut_texts, batch[text].type))
        batch = batch.set_column(place, batch.schema.field(place), column)
    return batch, taken


def _within(batch: pa.RecordBatch, taken: np.ndarray, text: str, max_coverage: float) -> pa.RecordBatch:
    """Rows that lost at most the given share of the words they had."""
    touched = np.flatnonzero(taken)
    if not len(touched):
        return batch
    left = [np.diff(words(block, LETTERS_DIGITS).bounds) for block in blocks(batch[text].take(pa.array(touched)))]
    keep = np.ones(len(batch), dtype=bool)
    keep[touched] = taken[touched] <= max_coverage * (taken[touched] + np.concatenate(left))
    return batch.filter(pa.array(keep))


def benchmark_indexes(benchmark: DataFrame, *, item_id: str = "item_id", text: str = "text", window: int = 10,
                      max_chars: int = AUTOMATON_CHARS) -> Iterator[BenchmarkIndex]:
    """Build automata over blocks of items of at most ``max_chars`` characters (or one longer item)."""
    rows, chars = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        if rows and chars + len(row[1] or "") > max_chars:
            yield BenchmarkIndex(rows, window)
            rows, chars = [], 0
        rows.append((row[0], row[1]))
        chars += len(row[1] or "")
    yield BenchmarkIndex(rows, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10,
                  max_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Benchmark passages of each document: ``doc_id, n_words, spans, items``, one row per input row.

    Words are runs of ASCII letters and digits and non-ASCII characters, in lower case.
    ``spans`` lists the word ranges covered by windows (both ends included), ``items``
    the ids of the items with an occurring window, sorted as strings. Null and empty
    texts have no words; null item ids mark words but are not listed; repeated items
    count once. The benchmark is sent to the tasks in blocks of bounded size, each
    held against all documents in a pass of its own.
    """
    found = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:bigint,last:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"))
    for number, index in enumerate(benchmark_indexes(benchmark, item_id=item_id, text=item_text, window=window,
                                                     max_chars=max_chars)):
        if number:  # one automaton at a time in a task's memory
            found = saved(found, "passages")
        found = _each(found, index, lambda batch, known: _find(batch, known))
    return found.drop("text")


def remove_passages(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = 10, max_coverage: float = 0.5,
                    max_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Marked stretches (see :func:`find_passages`) are cut out of the text, again if the
    cut joins words to a new passage, until no block of the benchmark finds any. A
    document that loses more than ``max_coverage`` of its words to all blocks together
    goes altogether. Other documents stay as they are, null texts too.
    """
    indexes = benchmark_indexes(benchmark, item_id=item_id, text=item_text, window=window, max_chars=max_chars)
    first, second = next(indexes), next(indexes, None)
    if second is None:  # a single block leaves nothing behind, and one pass is enough
        return _each(docs, first, lambda batch, known: _within(*_clean(batch, known, text), text, max_coverage))

    count = free_name(docs.columns, "taken")

    def clean(batch: pa.RecordBatch, known: BenchmarkIndex) -> pa.RecordBatch:
        batch, taken = _clean(batch, known, text)
        place = batch.schema.get_field_index(count)
        return batch.set_column(place, batch.schema.field(place), pc.add(batch[count], pa.array(taken)))

    columns = docs.columns
    docs, before = docs.withColumn(count, F.lit(0).cast("long")), 0
    while True:
        for index in benchmark_indexes(benchmark, item_id=item_id, text=item_text, window=window, max_chars=max_chars):
            docs = saved(_each(docs, index, clean), "passages")
        total = docs.agg(F.sum(count)).first()[0] or 0
        if total == before:
            break
        before = total
    return _each(docs, None, lambda batch, _: _within(batch, batch[count].to_numpy(), text, max_coverage)).select(*columns)


def _each(df: DataFrame, index: BenchmarkIndex, work) -> DataFrame:
    """Apply ``work(batch, index)`` to every batch, with the index sent once to each executor."""
    shared = df.sparkSession.sparkContext.broadcast(index)
    return df.mapInArrow(lambda batches: (work(batch, shared.value) for batch in batches), df.schema)
