"""Find secrets such as keys and passwords by fixed rules and a character network.

The rules find values given to a telling name, access key ids and long hexadecimal
strings. The network judges every other string that could be a secret, together with the
characters around it: a convolution over single characters, its strongest answers
before, in and behind the string, and a logistic output.

It learns from all labelled findings: in every round each task trains the network on its own
share of them, and the tasks' networks are averaged. Its output is calibrated on the findings
held back from training, and the threshold is the highest that still finds the wanted share of these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.storage import saved

KINDS = ("assign", "access", "hex")
ADDED = "secret"

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")  # a shorter run is no match, and a run is never split
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
_DIGIT = re.compile(r"[0-9]")
_GIVEN = re.compile(r"[:=] ?[\"']?\Z")

#: Characters that the network sees before, in and behind a string; longer strings are judged piece by piece.
BEFORE, PIECE, BEHIND = 24, 40, 8
WIDTH = BEFORE + PIECE + BEHIND
KERNEL, FILTERS, SIGNS = 5, 32, 97
#: Where the answers that belong to each of the three parts begin.
_PARTS = (0, BEFORE - KERNEL // 2, BEFORE + PIECE - KERNEL // 2)
_CODES = np.clip(np.arange(128) - 31, 0, SIGNS - 1)  # printable signs; the last code is for all others
_CODES[1:32] = _CODES[127] = SIGNS - 1


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every rule match, by start and kind.

    A value behind a telling name (in any case) needs 8 characters or more, an access key
    id 16 and a hexadecimal string 32. Each kind is searched from left to right without
    overlaps; the search goes on behind a match that is too short.
    """
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return [(a, b, KINDS[kind]) for a, b, kind in sorted(spans, key=lambda s: (s[0], s[2]))]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings of 8 or more characters used in keys that hold a digit or are given to a name."""
    for m in _RUN.finditer(text):
        start, end = m.span()
        name = m[0].find("=") + 1
        named = 0 < name <= len(m[0]) - 8
        start += name if named else 0
        while end > start and text[end - 1] in ".-":
            end -= 1
        if end - start >= 8 and (named or _DIGIT.search(text, start, end) or _GIVEN.search(text, max(0, start - 3), start)):
            yield start, end


def judged_candidates(text: str, rules: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, bool]]:
    """Every candidate, and whether one of the rules' spans (sorted by start) touches it."""
    reach = i = 0
    for start, end in candidates(text):
        while i < len(rules) and rules[i][0] < end:
            reach = max(reach, rules[i][1])
            i += 1
        yield start, end, reach > start


def _windows(text: str, start: int, end: int) -> Iterator[str]:
    """What the network sees of a candidate: each piece of it with the characters around the whole."""
    before = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0")
    behind = text[end:end + BEHIND].ljust(BEHIND, "\0")
    for at in range(start, end, PIECE):
        if at == start or end - at >= 8:
            yield before + text[at:min(at + PIECE, end)].ljust(PIECE, "\0") + behind


def _codes(windows: list[str]) -> np.ndarray:
    signs = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CODES[np.minimum(signs, 127)].reshape(-1, WIDTH)


@dataclass
class SecretNetwork:
    """Weights by kernel place, sign and filter, the output's weights, its calibration and the threshold."""

    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 2.0  # no finding is that likely: an untrained network adds nothing

    def answers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each part, and where it is."""
        places = WIDTH - KERNEL + 1
        found = self.kernel[0][codes[:, :places]]
        for k in range(1, KERNEL):
            found += self.kernel[k][codes[:, k:k + places]]
        ends = (*_PARTS[1:], places)
        at = np.stack([a + found[:, a:b].argmax(axis=1) for a, b in zip(_PARTS, ends)], axis=1)
        return np.take_along_axis(found, at, axis=1) + self.bias, at

    def raw(self, codes: np.ndarray) -> np.ndarray:
        strongest = np.maximum(self.answers(codes)[0], 0).reshape(len(codes), -1)
        return strongest @ self.output[:-1] + self.output[-1]

    def likelihood(self, windows: list[str]) -> np.ndarray:
        """Calibrated probability of each window to show a secret."""
        if not windows:
            return np.zeros(0)
        raw = np.concatenate([self.raw(_codes(windows[i:i + 512])) for i in range(0, len(windows), 512)])
        return _logistic(self.scale[0] * raw + self.scale[1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


#: Most tasks that train side by side, and the findings that are worth a task of their own.
TASKS, SHARE = 32, 4000
_SHAPES = ((KERNEL, SIGNS, FILTERS), (FILTERS,), (3 * FILTERS + 1,))
_ENDS = np.cumsum([np.prod(shape) for shape in _SHAPES])


def _weights_of(flat: np.ndarray) -> list[np.ndarray]:
    """Views of the kernel, the bias and the output's weights in one row of numbers."""
    return [part.reshape(shape) for part, shape in zip(np.split(flat, _ENDS[:-1]), _SHAPES)]


def _untrained() -> np.ndarray:
    """Rows of numbers for the weights, and for the means and squares of their slopes."""
    random = np.random.default_rng(5)
    state = np.zeros((3, _ENDS[-1]), np.float32)
    kernel, _, output = _weights_of(state[0])
    kernel[:], output[:] = random.normal(0, 0.2, kernel.shape), random.normal(0, 0.1, output.shape)
    return state


def _train(state: np.ndarray, step: float, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray,
           random: np.random.Generator, rate: float = 0.01) -> float:
    """Lower the logistic loss by adaptive steps over batches, in place; returns the number of steps so far."""
    params, means, squares = map(_weights_of, state)
    model = SecretNetwork(*params)
    filters = np.arange(FILTERS)
    order = random.permutation(len(codes))
    for chosen in np.array_split(order, max(1, len(order) // 128)):
        step += 1
        answers, at = model.answers(codes[chosen])
        strongest = np.maximum(answers, 0).reshape(len(chosen), -1)
        error = (_logistic(strongest @ model.output[:-1] + model.output[-1]) - labels[chosen]) * weights[labels[chosen]] / len(chosen)
        back = (error[:, None] * model.output[:-1]).reshape(answers.shape) * (answers > 0)
        slopes = [np.zeros_like(model.kernel), back.sum(axis=(0, 1)), np.append(error @ strongest, error.sum())]
        for k in range(KERNEL):
            seen = codes[chosen][np.arange(len(chosen))[:, None, None], at + k]
            np.add.at(slopes[0][k], (seen, filters), back)
        for p, slope, mean, square in zip(params, slopes, means, squares):
            slope = slope + 1e-4 * p
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return step


def _trained(findings: DataFrame, weights: np.ndarray, epochs: int) -> SecretNetwork:
    """Train on every finding; both labels have ``weights``."""
    def learn(state: np.ndarray, step: float, epoch: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learnt, steps, seen = state.copy(), step, 0
            for batch in batches:
                if len(batch):
                    windows, labels = _varied(batch["window"].to_pylist(), batch["label"].to_numpy())
                    steps = _train(learnt, steps, _codes(windows), labels, weights, np.random.default_rng((epoch, seen)))
                    seen += len(batch)
            if seen:
                yield pa.RecordBatch.from_pydict({"state": [learnt.tobytes()], "steps": [float(steps)], "seen": [seen]})
        return run

    state, step = _untrained(), 0.0
    for epoch in range(epochs):
        found = findings.mapInArrow(learn(state, step, epoch), "state binary, steps double, seen bigint").collect()
        found.sort(key=lambda row: bytes(row["state"]))  # sums of the same numbers in the same order
        seen = [row["seen"] for row in found]
        state = np.average([np.frombuffer(row["state"], np.float32).reshape(state.shape) for row in found], axis=0, weights=seen).astype(np.float32)
        step = float(np.average([row["steps"] for row in found], weights=seen))
    return SecretNetwork(*_weights_of(state[0]))


#: Outputs are counted in steps of one 256th, up to 64 on either side of 0.
_STEPS, _MOST = 256, 64


def _counted_outputs(findings: DataFrame, model: SecretNetwork) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The network's different outputs for all findings, rounded down, with their labels and how often they occur.

    Secrets are also judged without their names, as they are when no rule finds them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, labels = _varied(batch["window"].to_pylist(), batch["label"].to_numpy())
            for i in range(0, len(windows), 512):
                raw = np.clip(model.raw(_codes(windows[i:i + 512])), -_MOST, _MOST)
                yield pa.RecordBatch.from_pydict({"output": np.floor(raw * _STEPS).astype(np.int32), "label": labels[i:i + 512].astype(np.int32)})

    rows = findings.mapInArrow(run, "output int, label int").groupBy("output", "label").count().collect()
    output, labels, counts = np.array(sorted(map(tuple, rows)), dtype=float).T
    return output / _STEPS, labels, counts


def _calibrate(raw: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make the output a probability (logistic regression on one value)."""
    x, fit = np.stack([raw, np.ones_like(raw)], axis=1), np.array([1.0, 0.0])
    # Labels are drawn in a little, so that a perfect separation has a finite answer.
    secrets, others = counts @ labels, counts @ (1 - labels)
    target = np.where(labels > 0, (secrets + 1) / (secrets + 2), 1 / (others + 2))
    for _ in range(50):
        p = _logistic(x @ fit)
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        fit -= np.clip(np.linalg.solve(curve, x.T @ (counts * (p - target))), -1, 1)
    return float(fit[0]), float(fit[1])


def label_findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """``window, label`` of every piece of every candidate: 1 if a rule confirms it, else 0."""
    @F.arrow_udf("array<struct<window:string,label:int>>")
    def compute(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value = value.as_py() or ""
            out.append([{"window": window, "label": int(confirmed)}
                        for a, b, confirmed in judged_candidates(value, rule_spans(value)) for window in _windows(value, a, b)])
        return pa.array(out, pa.list_(pa.struct([("window", pa.string()), ("label", pa.int32())])))

    return docs.select(F.explode(compute(F.col(text))).alias("found")).select("found.*")


def _varied(windows: list[str], labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The examples, and secrets once more in the other case and in the surroundings of other strings.

    So the network learns what the strings themselves look like, not only the names before them.
    """
    random = np.random.default_rng(9)
    others = [w for w, label in zip(windows, labels) if not label]
    out, known = list(windows), list(labels)
    for window, label in zip(windows, labels):
        if label and others:
            value = window[BEFORE:BEFORE + PIECE]
            other = others[random.integers(len(others))]
            for changed in (value, value.swapcase()):
                out.append(other[:BEFORE] + changed + other[-BEHIND:])
                known.append(label)
    return out, np.array(known, dtype=int)


def held_back(window: str = "window") -> Column:
    """A fixed quarter of the findings, which sets the threshold instead of training the network."""
    return F.pmod(F.xxhash64(window), F.lit(4)) == 1


def fit_network(findings: DataFrame, *, least_recall: float = 0.98, epochs: int = 8) -> SecretNetwork:
    """Learn from ``window, label`` findings (see :func:`label_findings`; labels may come from people).

    Every different finding counts once. A quarter of them, see :func:`held_back`,
    calibrates the output and sets the threshold: the highest that finds ``least_recall``
    of the secrets among them. With fewer than 20 secrets there, all findings serve for
    both. Without findings of both labels the network adds nothing to the rules.
    """
    known = saved(findings.where("window is not null and label is not null").groupBy("window").agg(F.max("label").cast("int").alias("label"))
                  .withColumn("held", held_back()), "findings")
    sizes = {(row["held"], row["label"]): row["count"] for row in known.groupBy("held", "label").count().collect()}
    apart = sizes.get((True, 1), 0) >= 20 and all(sizes.get((False, label)) for label in (0, 1))
    others, secrets = (sizes.get((False, label), 0) + (0 if apart else sizes.get((True, label), 0)) for label in (0, 1))
    if not others or not secrets:
        return SecretNetwork(*_weights_of(np.zeros(_ENDS[-1], np.float32)))
    # Both labels weigh the same; every secret is seen in three forms.
    weights = 0.5 * (others + 3 * secrets) / np.array([others, 3 * secrets])
    tasks = min(TASKS, -(-(others + secrets) // SHARE))

    def dealt(findings: DataFrame) -> DataFrame:
        """In the order of a hash, each batch holds findings of all kinds, and reruns see the same batches."""
        return findings.repartition(tasks, "window").sortWithinPartitions(F.xxhash64("window", F.lit(1)), "window")

    training = dealt(known.where(~F.col("held")) if apart else known).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _trained(training, weights, epochs)
    finally:
        training.unpersist()
    raw, labels, counts = _counted_outputs(dealt(known.where("held") if apart else known), model)
    model.scale = _calibrate(raw, labels, counts)
    likely, found = _logistic(model.scale[0] * raw + model.scale[1])[labels > 0], counts[labels > 0]
    order = np.argsort(likely, kind="stable")
    missed = int((1 - least_recall) * found.sum())
    model.threshold = float(likely[order][np.searchsorted(np.cumsum(found[order]), missed, side="right")])
    return model


def _added(texts: list[str | None], rules: list[list[tuple[int, int, str]]], model: SecretNetwork) -> list[list[tuple[int, int, str]]]:
    """Strings that the network takes for secrets and no rule touches."""
    owners, windows = [], []
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]

    def judge() -> None:
        likely: dict[tuple[int, int, int], float] = {}
        for owner, p in zip(owners, model.likelihood(windows).tolist()):
            likely[owner] = max(p, likely.get(owner, 0.0))
        for (row, a, b), p in likely.items():
            if p >= model.threshold:
                found[row].append((a, b, ADDED))
        owners.clear()
        windows.clear()

    for row, text in enumerate(texts):
        for a, b, confirmed in judged_candidates(text, rules[row]) if text else ():
            if not confirmed:
                for window in _windows(text, a, b):
                    owners.append((row, a, b))
                    windows.append(window)
                if len(windows) > 4096:
                    judge()
    judge()
    return found


_SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"


def secret_spans(text: Column, model: SecretNetwork) -> Column:
    """``struct(rules, all)``: character ranges of secrets, end not included, with their kind.

    ``all`` adds what the network finds beside the rules' spans, as kind ``secret``. Null
    and empty texts have none; whole texts are searched, whatever their length.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf(f"struct<rules:{_SPANS},all:{_SPANS}>")
    def compute(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        rules = [rule_spans(value) if value else [] for value in texts]
        both = [sorted([*base, *more], key=lambda s: s[0]) for base, more in zip(rules, _added(texts, rules, model))]
        columns = [pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in side], kind) for side in (rules, both)]
        return pa.StructArray.from_arrays(columns, names=["rules", "all"])

    return compute(text)
