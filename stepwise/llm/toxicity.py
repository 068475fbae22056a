"""Toxicity by compression distance: which dictionary compresses a passage better?

Two zstandard dictionaries are learnt, one on ordinary text and one on what sets toxic
text apart. The toxic compressor gets both, the ordinary one only the first, so ordinary
text compresses alike with either, and every byte that the toxic dictionary saves is
evidence. A logistic curve over the bytes saved, fitted on labelled texts, sets how many
make a document toxic.

The toxic dictionary holds the words of toxic texts whose beginnings are far rarer
elsewhere, so it also knows inflected and compound forms that no training text holds.
Every text is measured in two ways. It is compressed whole, passage by passage, which gives
the share of its bytes that the toxic dictionary saves. In a long text that share hides a few
toxic words, so the windows around all words that begin like a part of the toxic dictionary
are also compressed together, apart from the rest.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.words import blocks

RUN = 5
_TABLE_BITS = 20
#: A window: this many bytes before and after the start of a telling run.
BEFORE, AFTER = 1, 11
#: Whole texts are compressed in passages of at most this many bytes, which end between words.
PASSAGE = 1600
#: Shortest beginning of a longer word that can be telling.
LEAST_LETTERS = 4
_fold = np.arange(256, dtype=np.uint8)
_fold[65:91] += 32
_fold[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class ToxicityModel:
    """Dictionary contents, and the logistic curve over 1 and the two savings."""

    ordinary: bytes
    toxic: bytes
    curve: np.ndarray


def _folded(data: np.ndarray) -> np.ndarray:
    """UTF-8 text in lower case, with a space for every sign, also for typographic quotes and dashes."""
    out = _fold[data]
    latin = np.flatnonzero(data[:-1] == 0xC2)  # U+0080 to U+00BF
    general = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] & 0xFE == 0x80))  # U+2000 to U+207F
    for at in (latin, latin + 1, general, general + 1, general + 2):
        out[at] = 32
    return out


def _runs(data: np.ndarray) -> np.ndarray:
    """A hash bucket for every run of bytes."""
    code = np.zeros(max(len(data) - RUN + 1, 0), dtype=np.uint32)
    for i in range(RUN):
        code = code * np.uint32(0x01000193) + data[i:i + len(code)]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - _TABLE_BITS)


def _compressor(content: bytes, strategy: int = zstandard.STRATEGY_BTULTRA) -> zstandard.ZstdCompressor:
    """Finds the shortest form of short inputs, without fixed-size frame fields."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=17, search_log=5, min_match=3, target_length=64,
        strategy=strategy, write_content_size=0, write_checksum=0, write_dict_id=0)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def _passages(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = start + PASSAGE
        if end < len(text):
            end = text.rfind(b" ", start + 1, end) + 1 or end
        yield text[start:end]
        start = end


class Scorer:
    """A model ready to measure texts."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.plain, self.both = _compressor(model.ordinary), _compressor(model.ordinary + model.toxic)
        # Whole texts: the ordinary part is equally near with both, so that only toxic words make a difference.
        self.whole = [_compressor(content, zstandard.STRATEGY_LAZY2) for content in (model.ordinary, model.toxic + model.ordinary)]
        # A known passage in front keeps short inputs compressible, so that every saved byte shows.
        self.known = model.ordinary[-600:-200]
        self.telling = np.zeros(1 << _TABLE_BITS, dtype=bool)
        toxic = np.frombuffer(model.toxic, np.uint8)
        self.telling[_runs(toxic)[toxic[:max(len(toxic) - RUN + 1, 0)] == 32]] = True

    def savings(self, texts: pa.Array) -> np.ndarray:
        """What the toxic dictionary saves on each text: log of the bytes on its telling windows, and per cent of the whole."""
        out, share = np.zeros(len(texts)), np.zeros(len(texts))
        for block in blocks(texts):
            # A space in front of every text lets its first word count.
            data = np.insert(_folded(block.data), block.offsets[:-1], 32)
            offsets = block.offsets + np.arange(len(block.offsets))
            at = np.flatnonzero(self.telling[_runs(data)])
            rows = np.searchsorted(offsets, at, side="right") - 1
            inside = at + RUN <= offsets[rows + 1]
            at, rows = at[inside], rows[inside]
            windows: dict[int, list[bytes]] = defaultdict(list)
            done, last = 0, -1
            for place, row in zip(at.tolist(), rows.tolist()):
                if row == last and place + RUN <= done:
                    continue
                start = max(place - BEFORE, offsets[row], done if row == last else 0)
                done, last = min(place + AFTER, offsets[row + 1]), row
                windows[row].append(data[start:done].tobytes())
            for row, found in windows.items():
                passage = self.known + b"".join(found)
                out[block.first_row + row] = max(
                    len(self.plain.compress(passage)) - len(self.both.compress(passage)), 0)
            for row in range(len(offsets) - 1):
                text = data[offsets[row]:offsets[row + 1]].tobytes()
                plain, both = (sum(len(whole.compress(passage)) for passage in _passages(text)) for whole in self.whole)
                # The added length keeps a chance byte from counting for much in a short text.
                share[block.first_row + row] = 100 * max(plain - both, 0) / (len(text) + 400)
        return np.column_stack((np.log1p(out), share))

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = np.column_stack((np.ones(len(texts)), self.savings(texts)))
        return 1 / (1 + np.exp(-np.clip(x @ self.model.curve, -500, 500)))


def _plain_words(text: str) -> list[str]:
    return _folded(np.frombuffer(text.encode(), np.uint8)).tobytes().decode().split()


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(min(LEAST_LETTERS, len(word)), len(word) + 1)]


def _telling_words(toxic: list[list[str]], ordinary: list[list[str]], least_contexts: int, ratio: float) -> list[str]:
    """Words of toxic texts with a beginning that is far more common there, the most frequent last.

    The beginning must stand in many different surroundings, not only in copies of one text.
    """
    in_toxic = Counter(start for found in toxic for start in {start for word in set(found) for start in _beginnings(word)})
    in_ordinary = Counter()
    for found in ordinary:
        in_ordinary.update(in_toxic.keys() & {start for word in set(found) for start in _beginnings(word)})
    scale = (len(ordinary) + 1) / (len(toxic) + 1)
    contexts: dict[str, set] = {start: set() for start, n in in_toxic.items() if n * scale >= ratio * (in_ordinary[start] + 1)}
    for found in toxic:
        for before, word, after in zip(["", *found], found, [*found[1:], ""]):
            for start in contexts.keys() & _beginnings(word):
                contexts[start].add((before, after))
    telling = {start for start, near in contexts.items() if len(near) >= least_contexts}
    words = Counter(word for found in toxic for word in found if not telling.isdisjoint(_beginnings(word)))
    return sorted(words, key=lambda word: (words[word], word))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Let zstandard choose the most useful content; too few samples are used as they are."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def fit_toxicity(labelled: DataFrame, *, text: str = "text", label: str = "toxic", sample: int = 1500,
                 most_chars: int = 200_000, ordinary_size: int = 48_000, toxic_size: int = 8_000,
                 least_contexts: int = 10, ratio: float = 10.0) -> ToxicityModel:
    """Train the dictionaries and calibrate the curve on texts labelled 1 (toxic) or 0.

    Learns from about ``sample`` toxic and four times as many other texts, drawn by hash, whole
    and each distinct text once. Only texts of up to ``most_chars`` characters are drawn, which
    bounds what reaches the driver. Three in four build the dictionaries, the others the curve. If
    there are more telling words than ``toxic_size`` bytes hold, the rarest are left out. Without toxic
    texts every score is near 0.
    """
    known = labelled.where(F.col(label).isin(0, 1) & (F.length(text) <= most_chars)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    shares = [min(1.0, n * sample / max(sizes.get(k, 0), 1)) for k, n in ((0, 4), (1, 1))]
    bucket, share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)), F.element_at(F.array(*map(F.lit, shares)), F.col("label") + 1)
    # The first test needs no label, so it thins the texts out before they meet their labels.
    chosen = (bucket < max(shares) * (1 << 20)) & (bucket < share * (1 << 20))
    drawn = known.where(chosen).distinct().withColumn("order", F.xxhash64("text", F.lit(1)))
    rows = sorted(drawn.collect(), key=lambda r: (r["order"], r["text"]))
    learn, check = [row for i, row in enumerate(rows) if i % 4], rows[::4]
    toxic, ordinary = ([_plain_words(r["text"]) for r in learn if r["label"] == k] for k in (1, 0))
    telling = sorted(_telling_words(toxic, ordinary, least_contexts, ratio))
    passages = [f" {' '.join(found[i:i + 8])} ".encode() for found in ordinary for i in range(0, len(found), 40)]
    known_words = [f" {word} ".encode() for word in telling]
    model = ToxicityModel(_dictionary(passages, ordinary_size), b"".join(known_words)[-toxic_size:], np.array([-5.0, 0.0, 0.0]))
    if not telling or not check:
        return model
    x = np.column_stack((np.ones(len(check)), Scorer(model).savings(pa.array([r["text"] for r in check]))))
    y = np.array([r["label"] for r in check], dtype=float)
    weight = np.array([max(sizes.get(k, 0), 1) / max((y == k).sum(), 1) for k in (0, 1)])[y.astype(int)]
    weight *= len(y) / weight.sum()
    curve = np.zeros(x.shape[1])
    for _ in range(100):  # Newton steps for the regularised logistic likelihood, none longer than 0.5
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -500, 500)))
        slope = x.T @ (weight * (y - p)) - 0.1 * curve
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(curve)), slope)
        curve += step * min(1.0, 0.5 / max(np.linalg.norm(step), 1e-12))
    return ToxicityModel(model.ordinary, model.toxic, curve)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, 0 to 1. Null and empty texts score as texts without evidence."""
    scorer: list[Scorer] = []

    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        if not scorer:
            scorer.append(Scorer(model))
        return pa.array(scorer[0].scores(texts))

    return compute(text)
