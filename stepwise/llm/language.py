"""Label the language of every stretch of a text, and of the text as a whole.

Every word gets a score for each language: the log-likelihood of its letter trigrams.
The word's script first narrows the candidates to languages written in it. A Viterbi
path over the words then trades these scores against a penalty for each switch, so a
text in two languages comes out as a few spans, not as a language per word.

For most texts one language is best throughout. That is proved without a trellis: if
no stretch of words gains more than the penalty in any other language, no switch can
pay. Only the remaining texts are decoded word by word, many of them side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.words import Block, blocks

TABLE_BITS = 16
UNKNOWN = "und"
#: First UTF-8 byte of the first character of each script's range; a range ends where the next begins.
SCRIPT_RANGES = {
    "latin": 0x00, "greek": 0xCD, "cyrillic": 0xD0, "armenian": 0xD4, "hebrew": 0xD6, "arabic": 0xD8,
    "indic": 0xE0, "other": 0xE1, "kana": 0xE3, "han": 0xE4, "hangul": 0xEA, "rare": 0xEE,
}
_script_of = np.searchsorted(list(SCRIPT_RANGES.values()), np.arange(256), side="right") - 1
_letter = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_fold = np.arange(256, dtype=np.uint32)
_fold[65:91] += 32


@dataclass
class LanguageModel:
    """Trigram log-likelihoods by hash bucket and language, and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _trigrams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash bucket of every letter byte with its neighbours; each word's first bucket, start and end byte."""
    inside = _letter[block.data]
    codes = np.where(inside, _fold[block.data], 0).astype(np.uint32)
    edge = np.zeros(len(codes) + 1, dtype=bool)
    edge[block.offsets] = True
    before, after = np.concatenate(([0], codes[:-1])), np.concatenate((codes[1:], [0]))
    before[edge[:-1]] = 0
    after[edge[1:]] = 0
    bucket = ((before * np.uint32(0x9E3779B1) + codes * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D))
              & np.uint32(0xFFFFFFFF)).astype(np.uint32) >> np.uint32(32 - TABLE_BITS)
    at = np.flatnonzero(inside)
    first = before[at] == 0
    return bucket[at], np.flatnonzero(first), at[first], at[after[at] == 0] + 1


def fit_languages(labelled: DataFrame, *, text: str = "text", lang: str = "lang", sample: int = 2000) -> LanguageModel:
    """Count letter trigrams by language over at most about ``sample`` texts of each.

    Texts are drawn by hash, so copies come or stay away together; rows without text or
    language are left out. Only the counts reach the driver: one number per language and
    hash bucket.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, sample / n))).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches):
        totals = np.zeros((len(languages), (1 << TABLE_BITS) + len(SCRIPT_RANGES)), dtype=np.int64)
        for batch in batches:
            owner = np.array([languages.index(x) for x in batch["lang"].to_pylist()], dtype=np.int64)
            for block in blocks(batch["text"]):
                buckets, firsts, starts, _ = _trigrams(block)
                row = np.searchsorted(block.offsets, starts, side="right") - 1
                of = owner[block.first_row + row]
                np.add.at(totals, (np.repeat(of, np.diff(np.append(firsts, len(buckets)))), buckets), 1)
                np.add.at(totals, (of, (1 << TABLE_BITS) + _script_of[block.data[starts]]), 1)
        which, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which, pa.int64()), pa.array(slot, pa.int64()), pa.array(totals[which, slot], pa.int64())],
            names=["lang", "slot", "n"])

    counts = np.zeros((len(languages), (1 << TABLE_BITS) + len(SCRIPT_RANGES)))
    for r in drawn.mapInArrow(count, "lang long, slot long, n long").groupBy("lang", "slot").agg(
            F.sum("n").alias("n")).toArrow().to_batches():
        counts[r["lang"].to_numpy(), r["slot"].to_numpy()] = r["n"].to_numpy()
    letters, scripts = counts[:, :1 << TABLE_BITS], counts[:, 1 << TABLE_BITS:]
    used = (letters.sum(axis=0) > 0).sum() + 1
    likely = np.log((letters + 0.5) / (letters.sum(axis=1, keepdims=True) + 0.5 * used))
    # Against the mean of all languages, so an unknown trigram says nothing.
    relative = np.where(letters.sum(axis=0) > 0, likely - likely.mean(axis=0), 0.0) if languages else likely
    usual = scripts >= 0.01 * scripts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.ascontiguousarray(relative.T, dtype=np.float32), usual & (scripts > 0))


def _word_scores(block: Block, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of each word by language, and its byte range."""
    buckets, firsts, starts, ends = _trigrams(block)
    if not len(firsts):
        return np.zeros((0, len(model.languages)), np.float32), starts, ends
    scores = np.add.reduceat(model.scores[buckets], firsts, axis=0)
    candidates = model.scripts.T[_script_of[block.data[starts]]]
    narrowed = candidates.any(axis=1)  # a script that no language uses leaves all of them
    scores[~candidates & narrowed[:, None]] -= 50.0
    return scores, starts, ends


def _switch_may_pay(scores: np.ndarray, bounds: np.ndarray, best: np.ndarray, penalty: float) -> np.ndarray:
    """Rows in which some stretch of words gains more than ``penalty`` in another language than the row's best."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    may = np.zeros(len(bounds) - 1, dtype=bool)
    own = scores[np.arange(len(scores)), best[rows]].astype(np.float64)
    for k in range(scores.shape[1]):
        gain = np.cumsum(scores[:, k] - own)
        before = np.concatenate(([0.0], gain[:-1]))
        # A lower level for each next row makes the running minimum start anew there.
        level = rows * (np.ptp(gain) + 1.0 if len(gain) else 1.0)
        lowest = np.minimum.accumulate(before - level) + level
        np.logical_or.at(may, rows[gain - lowest > penalty], True)
    return may


def viterbi(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best language of each word of each text; texts are decoded side by side, longest first."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    n_languages = scores[0].shape[1]
    flat = np.concatenate([scores[i] for i in order])
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    came_from = np.empty(flat.shape, dtype=np.uint8 if n_languages < 256 else np.uint16)
    total = np.zeros((len(order), n_languages))
    same = np.arange(n_languages)
    for t in range(lengths[0]):
        live = int(np.searchsorted(-lengths, -t, side="left"))
        now = total[:live]
        top = now.argmax(axis=1)[:, None]
        switched = np.take_along_axis(now, top, axis=1) - penalty
        stay = now >= switched
        came_from[first[:live] + t] = np.where(stay, same, top)
        total[:live] = np.where(stay, now, switched) + flat[first[:live] + t]
    path = np.empty(len(flat), dtype=np.int64)
    state = total.argmax(axis=1)
    for t in range(lengths[0] - 1, -1, -1):
        live = int(np.searchsorted(-lengths, -t, side="left"))
        at = first[:live] + t
        path[at] = state[:live]
        state[:live] = came_from[at, state[:live]]
    out: list[np.ndarray] = [path[:0]] * len(order)
    for place, i in enumerate(order):
        out[i] = path[first[place]:first[place] + lengths[place]]
    return out


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.StructArray:
    """The language of each text, its share of the letters, and the spans."""
    n = len(texts)
    letters = np.zeros((n, len(model.languages)))
    spans: list[list[dict]] = [[] for _ in range(n)]
    hard: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []

    def settle(row: int, labels: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        np.add.at(letters[row], labels, ends - starts)
        change = np.flatnonzero(np.diff(labels)) + 1
        for a, b in zip([0, *change], [*change, len(labels)]):
            spans[row].append({"start": int(starts[a]), "end": int(ends[b - 1]), "lang": model.languages[labels[a]]})

    for block in blocks(texts):
        scores, starts, ends = _word_scores(block, model)
        if not len(scores) or not model.languages:
            continue
        bounds = np.searchsorted(starts, block.offsets)
        sums = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)))
        best = (sums[bounds[1:]] - sums[bounds[:-1]]).argmax(axis=1)
        mixed = _switch_may_pay(scores, bounds, best, penalty)
        # Spans count characters: continuation bytes don't start one.
        chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
        starts, ends = chars[starts], chars[ends]
        for row in np.flatnonzero(np.diff(bounds)):
            a, b, base = bounds[row], bounds[row + 1], chars[block.offsets[row]]
            at = block.first_row + row
            if mixed[row]:
                hard.append((at, scores[a:b].copy(), starts[a:b] - base, ends[a:b] - base))
            else:
                letters[at, best[row]] = (ends[a:b] - starts[a:b]).sum()
                spans[at].append({"start": int(starts[a] - base), "end": int(ends[b - 1] - base),
                                  "lang": model.languages[best[row]]})
    if hard:
        for (row, _, starts, ends), labels in zip(hard, viterbi([h[1] for h in hard], penalty)):
            settle(row, labels, starts, ends)

    total = letters.sum(axis=1)
    found = total > 0
    winner = letters.argmax(axis=1) if model.languages else np.zeros(n, int)
    names = [model.languages[w] if f else UNKNOWN for w, f in zip(winner, found)]
    share = np.divide(letters.max(axis=1, initial=0), total, out=np.zeros(n), where=found)
    ascii_letters = pa.compute.match_substring_regex(texts, "[A-Za-z]").to_pylist()
    for row in np.flatnonzero(found):  # other characters than letters may have looked like words
        if not ascii_letters[row] and not any(c.isalpha() for c in texts[row].as_py()):
            names[row], share[row], spans[row] = UNKNOWN, 0.0, []
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(share), pa.array(spans, kind)],
                                      names=["lang", "share", "spans"])


def language_of(text: Column, model: LanguageModel, *, penalty: float = 12.0) -> Column:
    """``struct(lang, share, spans)`` for each text.

    ``lang`` has the most letters, ``share`` is its share of them, and ``spans`` are the
    stretches in one language as character ranges. Texts that are null or have no letter
    are ``und`` with share 0 and no spans. Ties go to the first language by name.
    """
    @F.arrow_udf("struct<lang:string,share:double,spans:array<struct<start:bigint,end:bigint,lang:string>>>")
    def compute(texts: pa.Array) -> pa.Array:
        return _label(texts, model, penalty)

    return compute(text)
