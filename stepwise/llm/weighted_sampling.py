"""Fingerprints of texts by consistent weighted sampling.

A text is a set of terms (pairs of neighbouring words) weighted by how often they occur.
For each of the fingerprint's positions every term draws fixed gamma and uniform
variates, from which its weight gives a key; the term with the smallest key is the
position's sample. Two texts take the same sample with a probability equal to their
generalised Jaccard similarity, ``sum(min(weights)) / sum(max(weights))``, so the share
of equal positions estimates it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stepwise.llm.words import NON_SPACE, blocks, mix, shingles, words

SAMPLES = 64
#: Terms share variates by this many bits of their hash; samples still tell them apart.
TERM_BITS = 15


@cache
def _variates() -> tuple[np.ndarray, ...]:
    """Per term and position: gamma ``r``, log of gamma ``c``, uniform ``b``, and the key of a term that occurs once."""
    rng = np.random.default_rng(20)
    shape = (1 << TERM_BITS, SAMPLES)
    r = rng.gamma(2.0, 1.0, shape).astype(np.float32)
    log_c = np.log(rng.gamma(2.0, 1.0, shape)).astype(np.float32)
    b = rng.random(shape, dtype=np.float32)
    return r, log_c, b, log_c + r * b - r


def _sample(terms: np.ndarray) -> np.ndarray:
    """One byte per position from the sampled term and its weight level."""
    r, log_c, b, once = _variates()
    terms = np.sort(terms)
    first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
    weights = np.diff(np.append(first, len(terms)))
    terms = terms[first]
    slots = (terms & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)
    keys = once[slots]
    often = np.flatnonzero(weights > 1)
    levels = np.zeros((len(often), SAMPLES), dtype=np.float32)
    if len(often):
        at = slots[often]
        levels = np.floor(np.log(weights[often, None]).astype(np.float32) / r[at] + b[at])
        keys[often] = log_c[at] - r[at] * (levels - b[at]) - r[at]
    best = keys.argmin(axis=0)
    place = np.searchsorted(often, best)
    level = np.zeros(SAMPLES, dtype=np.uint64)
    heavy = weights[best] > 1
    level[heavy] = levels[place[heavy], np.flatnonzero(heavy)].astype(np.int64).astype(np.uint64)
    return mix(terms[best] + level * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint8)


def text_fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprints in hexadecimal; empty for null and for texts without words."""
    out = []
    for block in blocks(texts):
        terms, bounds = shingles(words(block, NON_SPACE), 2)
        out += [_sample(terms[a:b]).tobytes().hex() if b > a else "" for a, b in zip(bounds, bounds[1:])]
    return out


def fingerprint(text: Column) -> Column:
    """The text's fingerprint, two hexadecimal digits per sample. Equal texts have equal fingerprints."""
    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(texts), pa.string())

    return compute(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprinted texts, 0 to 1.

    Two texts without words are alike (1); a text with words is unlike one without (0).
    """
    @F.arrow_udf("double")
    def compute(left: pa.Array, right: pa.Array) -> pa.Array:
        result = np.array(pa.compute.equal(left, right).to_numpy(zero_copy_only=False), dtype=np.float64)
        full = np.flatnonzero(pa.compute.and_(pa.compute.greater(pa.compute.utf8_length(left), 0),
                                              pa.compute.greater(pa.compute.utf8_length(right), 0)).to_numpy(
                                                  zero_copy_only=False))
        if len(full):
            a, b = (np.frombuffer(bytes.fromhex("".join(side.take(pa.array(full)).to_pylist())), np.uint8)
                    .reshape(-1, SAMPLES) for side in (left, right))
            # One in 256 unlike samples agrees by chance.
            result[full] = np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)
        return pa.array(result)

    return compute(one, other)
