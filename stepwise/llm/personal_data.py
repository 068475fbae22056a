"""Find personal data with fixed rules and a semi-Markov conditional random field.

The rules find e-mail addresses, IP addresses, card and phone numbers exactly as stated
in :func:`rule_spans`. The random field adds what the rules miss: secrets such as keys
and passwords, and numbers written in other ways. It splits the tokens around digits and
signs into segments of at most ``LONGEST`` tokens and gives each a type. Scores come from
features of whole segments (their shape, digits, checksums, the word before), and a
dynamic programme over all bounded segmentations chooses boundaries and types together.

Its weights are learnt from the corpus: segments that the rules or well-known key formats
identify are the examples, everything else around them is not personal data.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
ADDED = ("secret",)
TYPES = ("none", *KINDS, *ADDED)
LONGEST = 5
BUCKETS = 1 << 12

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match always ends with a run of digits, so a new one can only start at the next run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Forms that are secrets by themselves: access key ids, and long values given to a telling name.
_KEY = re.compile(r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"
                  r"|\b(?:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}\"?[0-9A-Za-z+/_-]{8,200}\"?", re.IGNORECASE)
_TOKEN = re.compile(r"[^\s]+")
#: What a token that may belong to personal data holds: a digit or sign, or a telling name before a colon.
_TELLING = re.compile(r"[0-9@=]|\b(?:password|passwd|token|secret|api_?key)(?=\s{0,3}:)", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        # What stands before this sign can't be part of a later address.
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every rule match, by start and kind.

    Each kind is searched from left to right without overlaps; a match that fails its
    test (parts up to 255; 14 to 19 digits with a right checksum; 10 to 15 digits) is
    dropped, and the search goes on behind it.
    """
    spans = [(a, b, 0) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        spans += [(m.start(), m.end(), 1) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), m.end(), 2))
        spans += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return [(a, b, KINDS[k]) for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))]


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Token ranges around telling tokens, with one more token at either side; nearby ones are joined.

    A very long series of telling tokens is cut into regions of 200.
    """
    if not _TELLING.search(text):
        return
    region: list[tuple[int, int]] = []
    before, behind = None, 0
    for m in _TOKEN.finditer(text):
        named = _TELLING.search(text, m.start(), min(m.end() + 4, len(text)))
        if (named and named.start() < m.end()) or (region and m[0].startswith("(")):
            if not region and before:
                region.append(before)
            region.append(m.span())
            # The value may stand behind a colon of its own.
            behind = 2 if named and named[0][0].isalpha() else max(behind, 1)
        elif region:
            region.append(m.span())
            behind -= 1
        before = m.span()
        if region and (behind < 0 or len(region) >= 200):
            yield region
            region = []
    if region:
        yield region


def _bucket(name: str) -> int:
    h = 2166136261
    for c in name.encode():
        h = (h ^ c) * 16777619 & 0xFFFFFFFF
    return (h ^ h >> 15) % BUCKETS


_SHAPE = str.maketrans({**{c: "9" for c in "0123456789"}, **{c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"},
                        **{c: "a" for c in "abcdefghijklmnopqrstuvwxyz"}})
_RUNS = re.compile(r"(.)\1+", re.DOTALL)


def _features(text: str, tokens: list[tuple[int, int]], i: int, j: int) -> list[int]:
    """Hash buckets of what is true of tokens ``i`` to ``j`` (not included) as a whole."""
    whole = text[tokens[i][0]:tokens[j - 1][1]]
    head = whole[:300]
    core = head.strip(".,;:!?\"'()")
    digits = _digits(head)
    shape = _RUNS.sub(r"\1", core.translate(_SHAPE))[:24]
    before = text[tokens[i - 1][0]:tokens[i - 1][1]][:30].lower() if i else ""
    variety = len(set(core)) // 4
    names = ["any", f"tokens {j - i}", f"shape {shape}", f"digits {min(len(digits), 20)}",
             f"size {int(2 * math.log2(len(whole) + 1))}", f"before {before[-12:]}" if before.endswith(("=", ":")) else "plain before",
             f"at {'@' in core} plus {core.startswith('+')} equals {'=' in core} dots {min(core.count('.'), 4)}",
             f"letters {any(c.isalpha() for c in core)} digits {min(len(digits) // 3, 6)} variety {variety}",
             f"checksum {14 <= len(digits) <= 19 and luhn(digits)} separators {min(len(core) - len(digits), 3)}"]
    return [_bucket(n) for n in names]


@dataclass
class SegmentModel:
    """Weights by type and feature bucket."""

    weights: np.ndarray


def _segments(text: str, tokens: list[tuple[int, int]]) -> dict[tuple[int, int], list[int]]:
    n = len(tokens)
    return {(i, j): _features(text, tokens, i, j) for i in range(n) for j in range(i + 1, min(i + LONGEST, n) + 1)}


def _scores(model: SegmentModel, segments: dict[tuple[int, int], list[int]]) -> dict[tuple[int, int], np.ndarray]:
    """Score of each segment as each type; what is not personal data is split into single tokens."""
    if not segments:
        return {}
    found = model.weights[:, np.array(list(segments.values()))].sum(axis=2).T
    for row, (i, j) in zip(found, segments):
        if j - i > 1:
            row[0] = -np.inf
    return dict(zip(segments, found))


def segment(text: str, tokens: list[tuple[int, int]], model: SegmentModel) -> list[tuple[int, int, int]]:
    """The best segmentation: ``(first token, end token, type)``, without the type ``none``."""
    scores = _scores(model, _segments(text, tokens))
    best, back = [0.0], [(0, 0)]
    for j in range(1, len(tokens) + 1):
        options = [(best[i] + scores[i, j].max(), i, int(scores[i, j].argmax())) for i in range(max(0, j - LONGEST), j)]
        top = max(options)
        best.append(top[0])
        back.append(top[1:])
    out, j = [], len(tokens)
    while j:
        i, kind = back[j]
        if kind:
            out.append((i, j, kind))
        j = i
    return out[::-1]


def _known_segments(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]] | None:
    """Example segmentation of a region from the rules and key formats; none if a match spans too many tokens."""
    lo, hi = tokens[0][0], tokens[-1][1]
    found = [(a + lo, b + lo, TYPES.index(kind)) for a, b, kind in rule_spans(text[lo:hi])]
    found += [(m.start() + lo, m.end() + lo, TYPES.index("secret")) for m in _KEY.finditer(text[lo:hi])]
    out, done = [], 0
    for a, b, kind in sorted(found, key=lambda s: (s[0], -s[1])):
        i = next(k for k, t in enumerate(tokens) if t[1] > a)
        j = next(k for k, t in enumerate(tokens) if t[1] >= b) + 1
        if i < done:
            continue
        if j - i > LONGEST:
            return None
        out += [(k, k + 1, 0) for k in range(done, i)] + [(i, j, kind)]
        done = j
    return out + [(k, k + 1, 0) for k in range(done, len(tokens))]


def _gradient(text: str, tokens: list[tuple[int, int]], known: list[tuple[int, int, int]], model: SegmentModel,
              slope: np.ndarray) -> None:
    """Add the difference between known and expected feature counts, from forward and backward sums."""
    segments = _segments(text, tokens)
    scores, n = _scores(model, segments), len(tokens)
    total = {key: np.logaddexp.reduce(row) for key, row in scores.items()}
    ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[i] + total[i, j] for i in range(max(0, j - LONGEST), j)])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([total[i, j] + behind[j] for j in range(i + 1, min(n, i + LONGEST) + 1)])
    for (i, j), row in scores.items():
        np.subtract.at(slope, (slice(None), segments[i, j]), np.exp(row + ahead[i] + behind[j] - ahead[n])[:, None])
    for i, j, kind in known:
        np.add.at(slope[kind], segments[i, j], 1)


def fit_segments(docs: DataFrame, *, text: str = "text", sample: int = 1500, steps: int = 12, batch: int = 50,
                 rate: float = 0.3) -> SegmentModel:
    """Learn segment weights from the telling regions of about ``sample`` texts that have any.

    The texts are drawn by hash, and of each at most three regions reach the driver.
    The likelihood of their segmentations is raised by adaptive gradient steps over
    batches of regions.
    """
    telling = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(
        "[0-9][0-9 ().-]{5,}[0-9]|[0-9A-Z]{16}|@|=|(?i:password|passwd|token|secret|api_?key)\\s{0,3}:"))
    n = telling.count()
    drawn = telling.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < min(1.0, sample / max(n, 1)) * (1 << 20))

    @F.arrow_udf("array<string>")
    def regions(texts: pa.Array) -> pa.Array:
        return pa.array([[text[r[0][0]:r[-1][1]] for r, _ in zip(_regions(text), range(3))]
                         for text in texts.to_pylist()], pa.list_(pa.string()))

    examples = []
    for row in sorted(drawn.select(F.explode(regions("text")).alias("region")).distinct().collect()):
        tokens = [m.span() for m in _TOKEN.finditer(row["region"])][:30]
        known = _known_segments(row["region"], tokens)
        if known:
            examples.append((row["region"], tokens, known))
    model = SegmentModel(np.zeros((len(TYPES), BUCKETS)))
    model.weights[0, _bucket("any")] = 1.0
    squares = np.full(model.weights.shape, 1e-8)
    order = np.random.default_rng(3)
    for _ in range(steps if examples else 0):
        for chosen in np.array_split(order.permutation(len(examples))[:4 * batch], 4):
            slope = -1e-3 * model.weights
            for k in chosen:
                _gradient(*examples[k], model, slope)
            squares += slope ** 2
            model.weights += rate * slope / np.sqrt(squares)
    return model


def _trim(text: str, a: int, b: int) -> tuple[int, int]:
    """Without punctuation and quotes at the ends, which belong to the sentence."""
    while a < b and text[a] in "\"'(,;:.!?":
        a += 1
    while a < b and text[b - 1] in "\"'),;:.!?":
        b -= 1
    return a, b


def all_spans(text: str, model: SegmentModel) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The rules' spans, and these together with the spans that the random field adds beside them."""
    base = rule_spans(text)
    taken = sorted((a, b) for a, b, _ in base)
    more = []
    for tokens in _regions(text):
        for i, j, kind in segment(text, tokens, model):
            a, b = _trim(text, tokens[i][0], tokens[j - 1][1])
            at = np.searchsorted([x for x, _ in taken], b) if taken else 0
            if a < b and not any(y > a for _, y in taken[max(0, at - 4):at]):
                more.append((a, b, TYPES[kind]))
    order = {kind: k for k, kind in enumerate(TYPES)}
    return base, sorted([*base, *more], key=lambda s: (s[0], order[s[2]], s[1]))


_SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"


def personal_spans(text: Column, model: SegmentModel) -> Column:
    """``struct(rules, all)``: spans as character ranges, end not included, with their kind.

    Null and empty texts have none. Whole texts are searched, whatever their length.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf(f"struct<rules:{_SPANS},all:{_SPANS}>")
    def compute(texts: pa.Array) -> pa.Array:
        found = [all_spans(t, model) if t else ([], []) for t in texts.to_pylist()]
        columns = [pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in f[side]] for f in found], kind)
                   for side in (0, 1)]
        return pa.StructArray.from_arrays(columns, names=["rules", "all"])

    return compute(text)


def mask_personal_data(text: Column, model: SegmentModel) -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""
    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            pieces, done = [], 0
            for a, b, kind in all_spans(value, model)[1] if value else []:
                if b > done:
                    pieces += [value[done:a], f"<{kind}>"] if a >= done else []
                    done = b
            out.append("".join([*pieces, value[done:]]) if pieces else value)
        return pa.array(out, pa.string())

    return compute(text)
