"""Table operators on small made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

import corpus_pipeline
from stepwise.llm import decontamination, licenses, mixing, signature_trees, url_reputation
from stepwise.llm.components import connected_components

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, source string, size string, node string, spans int"


def _docs(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "s", "n", 1) for i, t in enumerate(texts)], SCHEMA)


def _low(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    texts = ["w " * rng.randrange(1, 9) for _ in range(900)] + [None, "", "  "]
    docs = spark.createDataFrame([(i, t, "abcd"[min(i % 23, 3)] if i % 7 else None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    taken, target, size = defaultdict(int), {}, {}
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["copies"] <= 3
        taken[source[r["doc_id"]]] += r["copies"] * r["size"]
        target[source[r["doc_id"]]], size[source[r["doc_id"]]] = r["target"], r["source_size"]
    assert len(rows) == len(texts) and sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 9 and target[s] <= 3 * size[s] for s in size)
    free = {s: target[s] / w for s, w in zip(["a", "b", "c", "d", None], (1, 2, 3, 1, 2)) if target[s] < 3 * size[s]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_urls_follow_the_longest_rule_then_the_host(spark):
    rows = [("https://Bad.example.com/x?y", 1)] * 40 + [("http://good.example.com/x", 0)] * 40 + [
        ("http://new.bad.example.com", None), ("http://a.net/p#q", None), ("http://a.net", None),
        ("http://a.net/ok/1", None), (None, None), ("no scheme", None)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "url string, bad int, host string")
    rules = [url_reputation.Rule("block", "net/"), url_reputation.Rule("allow", "a.net/ok/")]
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_reputation.judge_urls(pages, rules).collect()}
    assert found["https://Bad.example.com/x?y"] == ("bad.example.com", "/x", None, "block")
    assert found["http://good.example.com/x"] == ("good.example.com", "/x", None, "allow")
    assert found["http://a.net/p#q"] == ("a.net", "/p", "net/", "block")
    assert found["http://a.net"][2] is None and found["http://a.net/ok/1"][2:] == ("a.net/ok/", "allow")
    assert found[None][:2] == found["no scheme"][:2] == ("", "")
    assert url_reputation.judge_urls(pages.limit(0), rules).count() == 0


def test_license_phrases_and_labels(spark):
    stock = "gnu general public license apache cc by mit x GNU License, cc-by nc under the lesser".split()
    rng = random.Random(2)
    texts = [" ".join(rng.choice(stock) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "Licensed under the GNU Lesser General Public License", "CC BY-NC 4.0", "mit license " * 500]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(WORD, _low(text))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(found))
                  if found[at:at + len(phrase.split())] == phrase.split()]
        row = got[i]
        assert row["n_words"] == len(found) and row["phrase_places"] == len(places)
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row["phrase_labels"] == sorted({label for _, label in places}) and set(row["phrase_labels"]) <= set(row["labels"])
    assert got[302]["labels"] == ["lgpl"] and got[303]["labels"] == ["cc-by", "cc-by-nc"]


def test_licenses_by_identifier_short_name_and_text(spark):
    wanted = {
        "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: (ISC OR MIT)": "isc,mit",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache,mit", "released under the MIT": "mit",
        "uses MPL-2.0 code": "mpl", "EPL-2.0": "epl", "distributed under the terms of the zlib": "zlib",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person or organization": "boost",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "according to MIT and others": "", "released under pressure at MIT": "", "licensed under the MIT License": "mit"}
    got = {r["text"]: ",".join(r["labels"]) for r in licenses.scan_licenses(_docs(spark, list(wanted))).select("text", "labels").collect()}
    assert got == wanted


@pytest.mark.parametrize("max_chars", [10**6, 60])
def test_benchmark_passages_equal_a_search_for_every_window(spark, max_chars):
    rng = random.Random(3)
    items = [" ".join(rng.choice("abc") for _ in range(rng.choice((2, 5, 12)))) for _ in range(6)]
    bench = spark.createDataFrame([*enumerate(items), (0, items[0]), (None, "q r s"), (9, None)], "item_id long, text string")
    texts = [" ".join(rng.choice("abcd") for _ in range(rng.randrange(60))) for _ in range(80)] + [None, "", "x Q, r! s y"]
    docs = _docs(spark, texts)
    got = {r["doc_id"]: r for r in decontamination.find_passages(docs, bench, window=10, max_chars=max_chars).collect()}
    for i, text in enumerate(texts):
        found, hit, owners = re.findall(WORD, _low(text)), set(), set()
        for item, own in [*enumerate(items), (None, "q r s")]:
            own = own.split()
            n = min(10, len(own))
            for k in range(len(own) - n + 1):
                for at in range(len(found) - n + 1):
                    if found[at:at + n] == own[k:k + n]:
                        hit.update(range(at, at + n))
                        owners.add(item)
        assert {w for s in got[i]["spans"] for w in range(s["first"], s["last"] + 1)} == hit
        assert got[i]["items"] == sorted(map(str, owners - {None})) and got[i]["n_words"] == len(found)
    clean = decontamination.remove_passages(docs, bench, max_coverage=1.0, max_chars=max_chars)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    assert all(not r["spans"] for r in decontamination.find_passages(clean, bench).collect())


@pytest.mark.parametrize("max_chars", [10**6, 20])
def test_coverage_adds_up_over_benchmark_blocks(spark, max_chars):
    bench = spark.createDataFrame([(1, "a b c d e f g h i j"), (2, "k l m n o p q r s t")], "item_id long, text string")
    docs = _docs(spark, ["a b c d e f g h i j k l m n o p q r s t " + "x " * n for n in (15, 25)])
    clean = decontamination.remove_passages(docs, bench, max_chars=max_chars).collect()
    assert [(r["doc_id"], r["text"].split()) for r in clean] == [(1, ["x"] * 25)]


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "one", "one", "one two"]
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice((8, 60, 150)))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = _low(text).split()
        sets.append({tuple(own[i:i + 4]) for i in range(max(len(own) - 3, min(len(own), 1)))})
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           signature_trees.near_copies(_docs(spark, texts), n=4, percent=85).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (50, 41)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 41: 41, 50: 41}


def test_pipeline_keeps_its_columns_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.saved(stage(spark, docs, odd), name)
        assert after.columns == docs.columns and after.count() > 0.8 * docs.count()
        docs = after
