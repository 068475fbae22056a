"""Draw the documents whose word use is closest to a target collection's, by importance resampling.

Features are the words and word pairs of a text, hashed into buckets. A bucket's gain is
the logarithm of how much more frequent it is in the target than in the corpus. A
document's weight is its features' mean gain; with a random amount of its own added
(Gumbel noise), the highest scores are a draw without replacement in proportion to the
exponentials of the weights.

Much of a corpus is lines that return: menus, notices, copies. Texts are therefore cut at
line breaks. The features of a distinct line are worked out once and multiplied by the
line's occurrences; pairs of words that stand on either side of a break are added apart.
Each task does this for the lines it reads, so no text is moved between tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.ranking import numbered
from stepwise.llm.storage import saved
from stepwise.llm.words import LETTERS_DIGITS, LOWER

BUCKETS = 10_000
#: Bytes of distinct lines that a task holds.
HELD = 1 << 24
LONG_LINE = 1 << 18
_ENTRY = 100  # bytes that an entry takes besides its line

_LINE_BREAK = 0x0A
_to_words = np.where(LETTERS_DIGITS, LOWER, 0x20).astype(np.uint8)
_to_words[_LINE_BREAK] = _LINE_BREAK
_TO_WORDS = bytes(_to_words)


def _features(words: list[bytes]) -> np.ndarray:
    """Buckets of all words and of all neighbouring words joined by a space."""
    single = list(map(crc32, words))
    pairs = map(crc32, map(b" ".__add__, words[1:]), single)  # goes on from the first word's checksum
    return np.fromiter((*single, *pairs), np.int64, max(0, 2 * len(words) - 1)) % BUCKETS


def _lines(text: str | None) -> Iterator[bytes]:
    """The text's lines, with A-Z in lower case and all that parts words as spaces.

    An endless line is cut between words too, so that a task holds few of its words at once.
    """
    for line in text.encode().translate(_TO_WORDS).split(b"\n") if text else ():
        at = 0
        while len(line) - at > LONG_LINE and (end := line.find(b" ", at + LONG_LINE)) >= 0:
            yield line[at:end]
            at = end
        yield line[at:]


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket's features occur in the task's texts."""
    totals = np.zeros(BUCKETS, dtype=np.int64)
    lines: Counter = Counter()
    held = 0

    def add_lines() -> None:
        for line, times in lines.items():
            np.add.at(totals, _features(line.split()), times)
        lines.clear()

    for batch in batches:
        for text in batch["text"]:
            last = b""
            for line in _lines(text.as_py()):
                if line not in lines:
                    held += len(line) + _ENTRY
                lines[line] += 1
                words = line.split(None, 1)
                if words:
                    if last:
                        totals[crc32(last + b" " + words[0]) % BUCKETS] += 1
                    last = line.rsplit(None, 1)[-1]
            if held > HELD:
                add_lines()
                held = 0
    add_lines()
    used = np.flatnonzero(totals)
    yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(totals[used])})


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Occurrences of features by bucket over all texts; ``BUCKETS`` figures, whatever the corpus's size."""
    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_bucket_counts, "bucket long, n long")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share of the target over its share of the corpus."""
    in_corpus, in_target = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of words and summed gain of every text; each distinct line is weighed once."""
    known: dict[bytes, tuple[int, int, bytes, bytes]] = {}
    held = 0

    def weigh(line: bytes) -> tuple[int, int, bytes, bytes]:
        words = line.split()
        return (len(words), int(gains[_features(words)].sum()), words[0], words[-1]) if words else (0, 0, b"", b"")

    for batch in batches:
        sizes, sums = [], []
        for text in batch["text"]:
            size = total = 0
            last = b""
            for line in _lines(text.as_py()):
                if line not in known:
                    held += len(line) + _ENTRY
                    if held > HELD:
                        known.clear()
                        held = len(line)
                    known[line] = weigh(line)
                n, gain, first, end = known[line]
                if n:
                    size += n
                    total += gain + (int(gains[crc32(last + b" " + first) % BUCKETS]) if last else 0)
                    last = end
            sizes.append(size)
            sums.append(total)
        yield pa.record_batch({"doc_id": batch["doc_id"], "words": pa.array(sizes, pa.int64()), "gain": pa.array(sums, pa.int64())})


def draw_towards(docs: DataFrame, target: DataFrame, *, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
                 percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document; ``rank`` is null for those not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, highest score first, ties by smaller id. The noise depends on ``seed`` and the
    id alone, so reruns agree. Words are runs of ASCII letters and digits and non-ASCII
    characters, with A-Z in lower case.

    Null and empty texts have no features and weight 0, and are never drawn. Repeated
    rows are drawn one by one; a null id counts as an empty one. An empty target, or one
    without words, leaves weights that favour rare features. No documents give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    weighed = source.mapInArrow(lambda batches: _weigh(batches, shared.value), f"doc_id {kind}, words long, gain long")
    features = F.greatest(2 * F.col("words") - 1, F.lit(0))
    mean = F.when(features > 0, F.expr("(gain - pmod(gain, 2 * words - 1)) div (2 * words - 1)")).otherwise(F.lit(0))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.select(
        "doc_id", features.alias("n_features"), mean.cast("long").alias("weight"), (F.col("words") >= least_words).alias("enough"),
        F.floor(-1000 * F.log(-F.log(chance))).cast("long").alias("noise"))
    scored = scored.select("doc_id", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"), "enough")
    # Written first, because finding the ranges to sort would weigh all texts once more.
    ranked = numbered(saved(scored, "scores"), [F.desc("enough"), F.desc("score"), F.asc("doc_id")], "rank")
    drawn = (ranked.where("enough").count() * percent) // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
