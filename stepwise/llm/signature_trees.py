"""Join near-equal texts on their word n-grams with signature trees.

A signature tree holds sets of n-grams. Each node has a bitmap in which every n-gram
below it sets a bit, and the range of set sizes below it. Two nodes are compared by the
largest overlap that their bitmaps and sizes allow; if no two sets below could reach the
wanted similarity, the pair is dropped with all its descendants. Pairs of sets that
remain are compared exactly.

One tree over all documents would have to be compared with itself in one place. So
documents are first routed to groves that each grow a small tree. Routing keys combine
four minimum hashes. Two sets miss each other in all :data:`KEYS` keys with a probability
of 2e-10 at a similarity of 85 per cent, 1.4e-7 at 80, and less the more alike they are. Then

1. every set joins the grove of the smallest set it shares a key with. That links nearly
   all members of a family of copies;
2. keys whose sets still lie in different components get groves of their own, so links
   that do not lead through a common neighbour are found too.

Groves are split into blocks of bounded size, each pair of blocks a task of its own.
Exact copies are one set from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.components import connected_components
from stepwise.llm.storage import saved
from stepwise.llm.words import NON_SPACE, blocks, mix, shingles, words

KEYS, HASHES_PER_KEY = 30, 4
BITMAP_BITS = 4096
FANOUT = 8
#: Sets in one block of a grove.
BLOCK_SETS = 500
_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(1, 1 << 31, KEYS * HASHES_PER_KEY, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, KEYS * HASHES_PER_KEY, dtype=np.uint32)
_KEY_FACTORS = _rng.integers(1, 1 << 62, (HASHES_PER_KEY, KEYS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(texts: pa.Array, n: int):
    """The sorted distinct n-gram hashes of every text."""
    for block in blocks(texts):
        values, bounds = shingles(words(block, NON_SPACE), n)
        for a, b in zip(bounds, bounds[1:]):
            grams = np.sort(values[a:b])
            yield grams[np.append(grams[1:] != grams[:-1], True)] if b > a else grams


def _set_id(grams: np.ndarray) -> bytes:
    return np.array([grams.sum(dtype=np.uint64), mix(grams).sum(dtype=np.uint64)]).tobytes()


def _keys(grams: np.ndarray) -> np.ndarray:
    """Routing keys; long sets are hashed in pieces."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        part = short[at:at + 1024] * _FACTORS[:, None]
        part ^= _OFFSETS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    own = low.reshape(HASHES_PER_KEY, KEYS).astype(np.uint64)
    return mix((own * _KEY_FACTORS).sum(axis=0, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def _sketch(batch: pa.RecordBatch, n: int) -> pa.RecordBatch:
    sizes, ids, keys = [], [], []
    for grams in _sets(batch["text"], n):
        sizes.append(len(grams))
        ids.append(_set_id(grams))
        keys.append(_keys(grams) if len(grams) else None)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
        names=["doc_id", "n_shingles", "set_id", "keys"])


def _grams(batch: pa.RecordBatch, n: int) -> pa.RecordBatch:
    found = list(_sets(batch["text"], n))
    return pa.RecordBatch.from_arrays(
        [pa.array([_set_id(g) for g in found], pa.binary()), pa.array([g.tobytes() for g in found], pa.binary())],
        names=["set_id", "grams"])


class SignatureTree:
    """Bitmaps, size ranges and collisions of all nodes, level by level from the sets up to the root."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        maps = np.zeros((len(sets), BITMAP_BITS // 8), dtype=np.uint8)
        for row, grams in zip(maps, sets):
            bits = np.zeros(BITMAP_BITS, dtype=np.uint8)
            bits[(grams & np.uint64(BITMAP_BITS - 1)).astype(np.int64)] = 1
            row[:] = np.packbits(bits)
        maps = maps.view(np.uint64)
        size = np.array([len(s) for s in sets])
        # N-grams that share a bit with another one of their set hide from the bitmap.
        hidden = size - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, size, size, hidden)]
        while len(maps) > 1:
            at = np.arange(0, len(maps), FANOUT)
            maps = np.bitwise_or.reduceat(maps, at, axis=0)
            least, most, hidden = (f.reduceat(v, at) for f, v in zip(
                (np.minimum, np.maximum, np.maximum), self.levels[-1][1:]))
            self.levels.append((maps, least, most, hidden))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Pairs of nodes below which two sets could be similar enough."""
        maps, least, most, hidden = self.levels[level]
        fits = (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
        overlap = np.empty(len(a), dtype=np.int64)
        for i in range(0, len(a), 4096):
            overlap[i:i + 4096] = np.bitwise_count(maps[a[i:i + 4096]] & maps[b[i:i + 4096]]).sum(axis=1, dtype=np.int64)
        overlap += np.minimum(hidden[a], hidden[b])
        # Similarity s needs an overlap of at least s / (1 + s) of both sizes together.
        return fits & ((100 + percent) * overlap >= percent * (least[a] + least[b]))

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Pairs of similar sets that connect each component; pairs already connected are passed over."""
        n = len(self.sets)
        parent = list(range(n))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        out = []

        def check(a: int, b: int) -> None:
            x, y = root(a), root(b)
            if x != y and similar(self.sets[a], self.sets[b], percent):
                parent[max(x, y)] = min(x, y)
                out.append((a, b))

        for i in range(1, n):  # most copies resemble the first set or their neighbour
            check(0, i)
            check(i - 1, i)
        a = b = np.zeros(1, dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            if level < len(self.levels) - 1:
                step = np.arange(FANOUT)
                a, b = (np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel(),
                        np.tile(b[:, None] * FANOUT + step, FANOUT).ravel())
                keep = (a <= b) & (b < len(self.levels[level][0]))
                a, b = a[keep], b[keep]
            if not level:
                component = np.array([root(i) for i in range(n)])
                keep = component[a] != component[b]
                a, b = a[keep], b[keep]
            keep = self.may_link(level, a, b, percent)
            a, b = a[keep], b[keep]
        for x, y in zip(a.tolist(), b.tolist()):
            check(x, y)
        return out


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection is at least ``percent`` of the union, in whole numbers."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _links_in_groves(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between sets that share a grove. ``members`` has ``grove, node``."""
    sizes = members.groupBy("grove").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("_n"))
    own = F.pmod(F.xxhash64("node"), F.col("_n")).cast("int")
    dealt = members.join(sizes, "grove").withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    tasks = dealt.select("node", F.xxhash64("grove", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("task"))

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        tree = SignatureTree([np.frombuffer(g, dtype=np.uint64) for g in table["grams"].to_pylist()])
        found = np.array(tree.links(percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return tasks.join(sets, "node").groupBy("task").applyInArrow(grow, "a long, b long")


def near_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                percent: int = 80) -> DataFrame:
    """Components of similar documents: ``doc_id, n_shingles, component_id``, one row per input row.

    Two documents link when the Jaccard similarity of their sets of word ``n``-grams is at
    least ``percent`` per cent. Words stand between ASCII white space, in lower case. A text
    of fewer words is one n-gram; null texts and texts without words link with nothing.
    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    sketches = saved(given.mapInArrow(lambda batches: (_sketch(batch, n) for batch in batches),
                                      f"doc_id {kind}, n_shingles long, set_id binary, keys array<long>"), "sketches")
    nodes = saved(sketches.where("n_shingles > 0").dropDuplicates(["set_id"]).select(
        F.monotonically_increasing_id().alias("node"), "set_id", "doc_id", "keys"), "nodes")
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = saved(keyed.join(shared.select("key", "first"), "key"), "shared-keys")

    wanted = nodes.join(shared.select("node").distinct(), "node", "left_semi").select("node", "set_id", "doc_id")
    texts = given.join(wanted.select(F.col("doc_id").alias("_id")).distinct(), F.col("doc_id").eqNullSafe(F.col("_id")),
                       "left_semi").select("text")
    sets = texts.mapInArrow(lambda batches: (_grams(batch, n) for batch in batches), "set_id binary, grams binary")
    sets = saved(sets.join(wanted.select("node", "set_id"), "set_id").select("node", "grams")
                 .dropDuplicates(["node"]), "sets")

    nearest = shared.groupBy("node").agg(F.min("first").alias("grove"))
    homes = nearest.select("grove", "node").union(nearest.select("grove", F.col("grove").alias("node"))).distinct()
    links = saved(_links_in_groves(homes, sets, percent), "links")

    found = connected_components(links)
    placed = shared.select("key", "node").join(found, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    # Keys with the same members make the same grove; one of them is enough.
    open_keys = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members")).where("low < high")
    open_keys = open_keys.groupBy("members").agg(F.min("key").alias("key")).select("key")
    rest = saved(placed.join(open_keys, "key").select(F.col("key").alias("grove"), "node"), "open-groves")
    links = saved(links.union(_links_in_groves(rest, sets, percent)), "links")

    found = connected_components(links)
    labelled = nodes.select("node", "set_id").join(found, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("_component"))
    labelled = sketches.select("doc_id", "n_shingles", "set_id").join(labelled, "set_id", "left")
    smallest = labelled.where("_component is not null").groupBy("_component").agg(F.min("doc_id").alias("_first"))
    return labelled.join(smallest, "_component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_first")).otherwise(F.col("doc_id")).alias("component_id"))
