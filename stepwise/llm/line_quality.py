"""Quality of documents from a linear-chain conditional random field over their lines.

Every line is good or bad. What speaks for either are features of the line (how much of
it is letters, digits or symbols, how often its words repeat, how long they are) and the
same features of the lines beside it; a learnt transition weight says how likely
neighbouring lines share a state. Forward-backward gives each line's probability of
being good, and their average, weighted by line length, is the document's quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.words import NON_SPACE, Block, blocks, words

FEATURES = ("one", "log length", "letters", "digits", "symbols", "capitals", "words of symbols only",
            "words ending in a symbol", "repeated word", "word from two before", "distinct words", "word length")
_alpha = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_digit = np.array([chr(b).isdigit() and b < 128 for b in range(256)])
_upper = np.array([65 <= b <= 90 for b in range(256)])
_symbol = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:!?'\"()-" for b in range(256)])


@dataclass
class LineModel:
    """Feature weights (own line and neighbours), and the log-odds of staying good and staying bad."""

    weights: np.ndarray
    stay_good: float
    stay_bad: float
    mean: np.ndarray
    spread: np.ndarray


def _line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, each line's length in bytes, and each row's range of lines.

    Every row has at least one line, an empty text one empty line.
    """
    data = block.data
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((block.offsets[:-1], breaks + 1)))
    # An empty row starts where the next row does; it still needs a line of its own.
    row_of = np.searchsorted(block.offsets, starts, side="right") - 1
    inside = starts < block.offsets[np.minimum(row_of + 1, len(block))]
    empty = np.flatnonzero(np.diff(block.offsets) == 0)
    starts, row_of = np.concatenate((starts[inside & (row_of < len(block))], block.offsets[empty])), np.concatenate(
        (row_of[inside & (row_of < len(block))], empty))
    order = np.argsort(row_of, kind="stable")
    starts, row_of = starts[order], row_of[order]
    n = len(starts)
    lengths = np.empty(n, dtype=np.int64)
    last = np.append(row_of[1:] != row_of[:-1], True)
    lengths[~last] = starts[1:][~last[:-1]] - starts[:-1][~last[:-1]]
    lengths[last] = block.offsets[row_of[last] + 1] - starts[last]

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[starts + lengths] - sums[starts]

    found = words(block, NON_SPACE)
    # Lines end at white space, so each word lies in the line where it starts.
    a, b = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, starts + lengths)
    line_of = np.repeat(np.arange(n), b - a)
    h = found.hashes

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_of, values, n) / np.maximum(b - a, 1)

    def same(distance: int) -> np.ndarray:
        out = np.zeros(len(h))
        out[distance:] = (h[distance:] == h[:-distance]) & (line_of[distance:] == line_of[:-distance])
        return out

    key = np.lexsort((h, line_of))
    fresh = np.ones(len(h))
    fresh[1:] = (h[key][1:] != h[key][:-1]) | (line_of[key][1:] != line_of[key][:-1])
    wide = np.maximum(lengths, 1)
    letters = np.concatenate(([0], np.cumsum(_alpha[data] | _digit[data])))
    x = np.stack([
        np.ones(n), np.log1p(lengths), total(_alpha[data]) / wide, total(_digit[data]) / wide,
        total(_symbol[data]) / wide, total(_upper[data]) / wide, per_word(letters[found.ends] == letters[found.starts]),
        per_word(_symbol[data[found.ends - 1]]) if len(h) else np.zeros(n), per_word(same(1)) if len(h) > 1 else np.zeros(n),
        per_word(same(2)) if len(h) > 2 else np.zeros(n), np.bincount(line_of[key], fresh, n) / np.maximum(b - a, 1),
        np.log1p(per_word((found.ends - found.starts).astype(float)))], axis=1)
    return x, lengths, np.searchsorted(row_of, np.arange(len(block) + 1))


def _with_neighbours(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Own features with those of the line before and after; a text's ends see themselves."""
    first, last = np.zeros(len(x), bool), np.zeros(len(x), bool)
    first[bounds[:-1]] = last[bounds[1:] - 1] = True
    at = np.arange(len(x))
    return np.concatenate((x, x[np.where(first, at, at - 1), 1:], x[np.where(last, at, at + 1), 1:]), axis=1)


def _chain(evidence: np.ndarray, bounds: np.ndarray, stay_good: float, stay_bad: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of good for each line, from the lines up to it and from the lines after it.

    All texts advance together, one line per step, longest first.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, sizes = bounds[:-1][order], lengths[order]

    def passed(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + stay_good, 0) - np.logaddexp(odds, stay_bad)

    forward, backward = evidence.copy(), np.zeros(len(evidence))
    for t in range(1, sizes[0] if len(sizes) else 0):
        live = int(np.searchsorted(-sizes, -t, side="left"))
        at = first[:live] + t
        forward[at] += passed(forward[at - 1])
        end = first[:live] + sizes[:live] - 1 - t
        backward[end] = passed(backward[end + 1] + evidence[end + 1])
    return forward, backward


def _odds(x: np.ndarray, bounds: np.ndarray, model: LineModel) -> np.ndarray:
    evidence = ((x - model.mean) / model.spread) @ model.weights
    forward, backward = _chain(evidence, bounds, model.stay_good, model.stay_bad)
    return forward + backward


def fit_line_quality(labelled: DataFrame, *, text: str = "text", label: str = "quality", sample: int = 3000,
                     most_lines: int = 200, steps: int = 300, rate: float = 0.05) -> LineModel:
    """Learn from documents labelled 1 (good) or 0 (bad), whose lines all get that label.

    Learns from about ``sample`` texts of each label, drawn by hash, and from the first
    ``most_lines`` lines of each; only their features reach the driver. The likelihood of
    the label sequences is raised by gradient steps (Adam), with each label weighted back
    to its share of all labelled texts.
    """
    known = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    shares = [min(1.0, sample / max(sizes.get(k, 0), 1)) for k in (0, 1)]
    bucket, share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)), F.element_at(F.array(*map(F.lit, shares)), F.col("label") + 1)
    # The first test needs no label, so it thins the texts out before they meet their labels.
    chosen = (bucket < max(shares) * (1 << 20)) & (bucket < share * (1 << 20))
    drawn = known.where(chosen)

    def features(batches):
        for batch in batches:
            rows = []
            for block in blocks(batch["text"]):
                x, _, bounds = _line_features(block)
                x = _with_neighbours(x, bounds).astype(np.float32)
                rows += [x[a:min(b, a + most_lines)].ravel() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.list_(pa.float32()))], names=["label", "x"])

    got = drawn.mapInArrow(features, "label int, x array<float>").toArrow()
    width = 3 * len(FEATURES) - 2
    if not len(got):
        return LineModel(np.zeros(width), 0.0, 0.0, np.zeros(width), np.ones(width))
    y = np.array(got["label"].to_pylist())
    texts = [np.asarray(v, dtype=np.float64).reshape(-1, width) for v in got["x"].to_pylist()]
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    x = np.concatenate(texts)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    mean[0], spread[0] = 0.0, 1.0
    x = (x - mean) / spread
    importance = np.array([max(sizes.get(k, 0), 1) / max((y == k).sum(), 1) for k in (0, 1)])[y]
    importance /= importance.sum()
    lines = np.diff(bounds)
    good = np.repeat(y, lines)
    weight = np.repeat(importance, lines)
    follows = np.ones(len(x), bool)
    follows[bounds[:-1]] = False
    at = np.flatnonzero(follows)
    params, m, v = np.zeros(width + 2), np.zeros(width + 2), np.zeros(width + 2)
    for step in range(1, steps + 1):
        evidence = x @ params[:width]
        forward, backward = _chain(evidence, bounds, params[width], params[width + 1])
        p = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        # Both lines of a pair are good: previous good by its own past, then the rest given that.
        past, ahead = forward[at - 1], evidence[at] + backward[at]
        log_gg, log_bb = past + ahead + params[width], np.full(len(at), params[width + 1])
        whole = np.logaddexp(np.logaddexp(log_gg, log_bb), np.logaddexp(past, ahead))
        slope = np.concatenate((x.T @ (weight * (good - p)), [
            (weight[at] * (good[at] - np.exp(log_gg - whole))).sum(),
            (weight[at] * (1 - good[at] - np.exp(log_bb - whole))).sum()])) - 1e-4 * params
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        params += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(params[:width], float(params[width]), float(params[width + 1]), mean, spread)


def text_quality(texts: pa.Array, model: LineModel) -> np.ndarray:
    out = []
    for block in blocks(texts, 1 << 20):
        x, lengths, bounds = _line_features(block)
        p = 1 / (1 + np.exp(-np.clip(_odds(_with_neighbours(x, bounds), bounds, model), -500, 500)))
        weight = lengths + 1.0
        out.append(np.add.reduceat(p * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1]))
    return np.concatenate(out) if out else np.zeros(0)


def quality(text: Column, model: LineModel) -> Column:
    """Expected share of the text in good lines, 0 to 1. Null and empty texts count as one empty line."""
    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(text_quality(texts, model))

    return compute(text)
