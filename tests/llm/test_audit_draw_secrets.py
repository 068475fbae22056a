"""Source audit, draw towards a target, and secret scan against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwise.llm import importance, jobs, secret_network, source_divergence
from stepwise.llm.ranking import numbered
from stepwise.llm.transducer import build_transducer
from tests.conftest import duck_views

DOCUMENTS = "doc_id long, text string, lang string, source string"


def test_a_transducer_gives_each_term_its_place():
    draw = random.Random(3)
    terms = sorted({bytes(draw.choices(b"ab\xc3\xa9z", k=draw.randint(1, 6))) for _ in range(3000)})
    asked = [*terms, b"q", b"abababab", b"\xff"]
    ends = np.cumsum([len(t) for t in asked])
    starts = ends - [len(t) for t in asked]
    built = build_transducer(terms)
    place = {term: i for i, term in enumerate(terms)}
    assert built.ordinals(np.frombuffer(b"".join(asked), np.uint8), starts, ends).tolist() == [place.get(t, -1) for t in asked]
    assert len(built.edges) < sum(map(len, terms)) / 3
    assert build_transducer([]).ordinals(np.frombuffer(b"a", np.uint8), np.array([0]), np.array([1])).tolist() == [-1]


def test_rows_are_numbered_in_order_over_all_tasks(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("n"))
    assert [r[0] - r[1] for r in numbered(rows, [F.desc("n")], "place").select("n", F.lit(5000) - F.col("place")).collect()] == [0] * 5000


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_source_audit_equals_its_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    want = duck_views(data).execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, jobs.source_audit(spark, data).collect())) == sorted(want)


def test_source_audit_in_small_blocks_with_odd_rows(spark, monkeypatch):
    draw = random.Random(4)
    words = ["ab", "abc", "b", "Été", "x" * 5000, "zz"]
    rows = [(i, " ".join(draw.choices(words[:2 + i % 5], k=6)), draw.choice([None, "", "en"]), draw.choice([None, "a", "b"])) for i in range(150)]
    rows += [(0, None, "en", "silent"), (0, "", "fr", "a"), (0, "rare words", "fr", None), *rows[:5]]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("number", F.lit(1))
    con = duckdb.connect()
    documents = docs.toPandas()
    con.register("documents", documents)
    want = sorted(con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    monkeypatch.setattr(source_divergence, "TERMS", 2)
    monkeypatch.setattr(source_divergence, "TERMS_IN_PASS", 3)
    monkeypatch.setattr(source_divergence, "CELLS", 4)
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == want
    assert ("fr", "", "pair", "a", 0, 1) in want
    assert source_divergence.source_divergence(docs.limit(0)).collect() == []


def plain_draw(docs: list[tuple[int, str | None]], target: list[str | None]) -> list[tuple]:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    here, there = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    size, wanted = sum(here.values()) + 10000, sum(there.values()) + 10000
    rows = []
    for doc_id, n, buckets in found:
        gains = [math.floor(1000 * math.log((there[b] + 1) * size / ((here[b] + 1) * wanted))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((n >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), doc_id, len(buckets), weight))
    enough = sorted((r for r in rows if r[0]), key=lambda r: (-r[1], r[2]))
    out = [(r[2], r[3], r[4], r[1], i if i <= len(enough) * 25 // 100 else None) for i, r in enumerate(enough, 1)]
    return sorted(out + [(r[2], r[3], r[4], r[1], None) for r in rows if not r[0]], key=repr)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_target_draw_equals_a_plain_one(spark, folder, request):
    data = request.getfixturevalue(folder)
    con = duck_views(data)
    want = plain_draw(con.execute("SELECT doc_id, text FROM documents").fetchall(),
                      [text for text, in con.execute("SELECT text FROM benchmark").fetchall()])
    assert sorted(map(tuple, jobs.target_draw(spark, data).collect()), key=repr) == want


def test_target_draw_of_odd_texts(spark, monkeypatch):
    menu = "Home | News\n"
    texts = [None, "", " \n ", menu * 30, "one\n\n two\nthree", "é ß " * 40, "word " * 100_000, menu * 30, "A b\r\nC " * 9]
    docs = spark.createDataFrame([(i % 8, text) for i, text in enumerate(texts)], "doc_id long, text string").withColumn("rank", F.lit("x"))
    target = spark.createDataFrame([(None,), ("news at home",)], "text string")
    got = sorted(map(tuple, importance.draw_towards(docs, target).collect()), key=repr)
    assert got == plain_draw([(i % 8, text) for i, text in enumerate(texts)], [None, "news at home"])
    assert importance.draw_towards(docs.limit(0), target).collect() == []
    assert len(importance.draw_towards(docs, target.limit(0)).collect()) == len(texts)


def test_secret_rules_equal_plain_patterns():
    name = "".join(f"[{c}{c.upper()}]" for c in "password")
    pieces = ["password", "PassWord", "=", ":", " ", "'", '"', "AKIA", "ABCDEFGH12345", "0123456789abcdef", "é", "x.y-z", "ſecret"]
    draw = random.Random(5)
    for _ in range(2000):
        text = "".join(draw.choices(pieces, k=12))
        want = [(m.start(), m.end(), "assign") for m in re.finditer(name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 8]
        want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        order = {"assign": 0, "access": 1, "hex": 2}
        assert secret_network.rule_spans(text) == sorted(want, key=lambda s: (s[0], order[s[2]]))


def made_up_key(draw: random.Random, signs: str = "0123456789abcdef", size: int = 32) -> str:
    return "".join(draw.choices(signs, k=size))


@pytest.fixture(scope="module")
def network(spark):
    """Learnt from made-up keys among addresses, dates and numbers."""
    draw = random.Random(6)
    rows = []
    for i in range(600):
        key = made_up_key(draw)
        rows.append((f"the token = \"{key}\" is set, mail{i}.example.com has it since 2024-0{i % 9 + 1}-1{i % 8}",))
        rows.append((f"call 555-{draw.randint(1000, 9999)} or 10.{i % 250}.35.25{i % 5}, part number-{i} of chapter-{i}",))
    docs = spark.createDataFrame(rows, "text string")
    return secret_network.fit_network(secret_network.label_findings(docs))


def test_the_network_finds_keys_that_no_rule_names(spark, network):
    draw = random.Random(7)
    keys = [made_up_key(draw, "0123456789ABCDEF") for _ in range(200)]
    texts = [f"Sent with {key}, see mail7.example.com from 2023-05-12" for key in keys] + [None, "", "no key here, call 555-1234"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = dict(docs.select("id", secret_network.secret_spans(F.col("text"), network).alias("s")).select("id", "s.all").collect())
    right = [(10, 42, "secret")]
    assert sum([tuple(s) for s in found[i]] == right for i in range(200)) >= 180
    assert found[200] == found[201] == found[202] == []


def test_every_finding_counts(spark):
    # Made-up keys; few of them look like words, and only all findings together show these.
    draw = random.Random(8)
    rows = [(f"the key is {made_up_key(draw)} now, mail{i}.example.com or part number-{i}",) for i in range(9000)]
    rows += [(f"token: {made_up_key(draw, 'aeiou-lmnr', 12)} at mail.example.com",) for _ in range(60)]
    findings = secret_network.label_findings(spark.createDataFrame(rows, "text string"))
    model = secret_network.fit_network(findings, least_recall=1.0, epochs=2)
    held = [row["window"] for row in findings.where(secret_network.held_back() & (F.col("label") == 1)).select("window").distinct().collect()]
    assert len(held) > 2000
    assert model.likelihood(held).min() >= model.threshold
    again = secret_network.fit_network(findings.repartition(5), least_recall=1.0, epochs=2)
    assert again.threshold == model.threshold and (again.kernel == model.kernel).all()


def test_a_long_text_of_secrets_and_a_network_without_examples(spark):
    text = "token=abcdefgh1 " * 50_000 + "X9" * 500
    docs = spark.createDataFrame([(text,), (text,), (None,)], "text string")
    untrained = secret_network.fit_network(secret_network.label_findings(docs.limit(0)))
    found = docs.select(secret_network.secret_spans(F.col("text"), untrained).alias("s")).select(F.size("s.rules"), F.size("s.all")).collect()
    assert sorted(map(tuple, found)) == [(0, 0), (50_000, 50_000), (50_000, 50_000)]


def test_secret_digest_columns(spark, odd):
    rows = jobs.secrets_found(spark, odd).collect()
    docs = Counter(duck_views(odd).execute("SELECT doc_id FROM documents").fetchall())
    assert Counter((r["doc_id"],) for r in rows) == docs
    for r in rows:
        base = [s for s in r["spans"].split(",") if s and not s.startswith("secret")]
        assert r["n_assign"] + r["n_access"] + r["n_hex"] == len(base)
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
