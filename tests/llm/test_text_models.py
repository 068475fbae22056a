"""Text operators on small made-up texts: brute-force comparisons and accuracy on unseen texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepwise.llm import language, line_quality, personal_data, toxicity, weighted_sampling
from stepwise.llm.words import LETTERS_DIGITS, NON_SPACE, blocks, shingles, words

ODD_TEXTS = [None, "", " \n\t", "x", "...", "Été à Noël 12", "a" * 5000, "one two three " * 3000, "tab\tand\x0bline\x00zero", "日本語 текст"]


def _lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text)


@pytest.mark.parametrize("member, pattern", [(NON_SPACE, r"[^\x20\x09-\x0D]+"),
                                             (LETTERS_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
@pytest.mark.parametrize("limit", [8, 1 << 17])
def test_hashes_stand_for_the_same_words_as_the_pattern(member, pattern, limit):
    texts = [*ODD_TEXTS, "A b C a B c", "a b c a b"]
    seen = {}
    for block in blocks(pa.array(texts), limit):
        found = words(block, member)
        grams, bounds = shingles(found, 4)
        for row in range(len(block)):
            want = re.findall(pattern, _lower(texts[block.first_row + row] or ""))
            assert len(want) == found.bounds[row + 1] - found.bounds[row]
            runs = [tuple(want[i:i + 4]) for i in range(max(len(want) - 3, min(len(want), 1)))]
            for key, value in zip([*want, *runs], [*found.hashes[found.bounds[row]:found.bounds[row + 1]].tolist(),
                                                   *grams[bounds[row]:bounds[row + 1]].tolist()], strict=True):
                assert seen.setdefault(key, value) == value
    assert len(set(seen.values())) == len(seen)


def test_likeness_estimates_weighted_overlap(spark):
    rng = random.Random(3)
    rows = []
    for changed in (0, 20, 60, 200):
        one = [rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(200)]
        rows.append((" ".join(one), " ".join([*one[:200 - changed], *(f"z{i}" for i in range(changed))])))
    rows += [(None, ""), ("a b", None)]
    df = spark.createDataFrame(rows, "one string, other string").select(
        "one", "other", weighted_sampling.fingerprint(F.col("one")).alias("f"), weighted_sampling.fingerprint(F.col("other")).alias("g"))
    for row in df.select("*", weighted_sampling.likeness(F.col("f"), F.col("g")).alias("near")).collect():
        a, b = (Counter(zip(t.split(), t.split()[1:])) for t in (row["one"] or "", row["other"] or ""))
        union = sum((a | b).values())
        assert abs(row["near"] - (sum((a & b).values()) / union if union else 1.0)) < 0.2
        assert row["near"] == 1.0 or row["one"] != row["other"]


def _rule_spans(text):
    """The rules as plain regular expressions."""
    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    found = [(m.start(), k, m.end(), name) for k, (name, (pattern, right)) in enumerate(rules.items())
             for m in re.finditer(pattern, text) if right(m[0])]
    return [(a, b, name) for a, _, b, name in sorted(found)]


def test_rule_spans_equal_plain_patterns():
    # Made-up strings from the characters that the rules look at.
    rng = random.Random(5)
    for alphabet in ("a1@.-_ é", "0123456789. ", "0123456789 -+()", "41 -.@b+"):
        for _ in range(1500):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
            assert personal_data.rule_spans(text) == _rule_spans(text), text
    for text in ("4111 1111 1111 1111", "1" * 100_000, "@" * 50_000, "a" * 100_000, "1." * 50_000, "+1" + " " * 50_000):
        personal_data.rule_spans(text)


def test_secrets_are_learnt_and_masked(spark):
    # Made-up personal data and secrets.
    rng = random.Random(6)
    rows = [(i, f"words before {kind} and after, number {i}") for i in range(200) for kind in [rng.choice([
        f"password={rng.getrandbits(70):018x}", f"+1 (555) 555-{rng.randrange(1000, 9999)}",
        f"user.{i}@mail.example.com", "nothing = here"])]]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.fit_segments(docs)
    masked = dict(map(tuple, docs.select("doc_id", personal_data.mask_personal_data(F.col("text"), model)).collect()))
    for i, text in rows:
        if i >= 1000:
            assert masked[i] == text
        elif "nothing" in text:
            assert masked[i] == text
        else:
            kind = "secret" if "password" in text else "email" if "@" in text else "phone"
            assert masked[i] == re.sub("before .* and", f"before <{kind}> and", text)


def test_secrets_of_letters_after_a_colon(spark):
    # Made-up secrets without digits.
    rng = random.Random(13)

    def secret():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(10, 18)))

    forms = ("password: {}", "api_key: {}", "Token : {}", "secret:{}", "password={}")
    rows = [(f"words before {rng.choice(forms).format(secret())} and after",) for _ in range(200)]
    rows += [(f"words before {i} and after: nothing = here",) for i in range(100)]
    model = personal_data.fit_segments(spark.createDataFrame(rows, "text string"))
    texts = [f"some text {form.format(secret())} goes on" for form in forms]
    for text in texts:
        [(a, b, kind)] = personal_data.all_spans(text, model)[1]
        assert kind == "secret" and text[b:] == " goes on" and a == len("some text ")
    masked = spark.createDataFrame([(t,) for t in texts], "text string").select(personal_data.mask_personal_data(F.col("text"), model))
    assert {r[0] for r in masked.collect()} == {"some text <secret> goes on"}
    assert not personal_data.all_spans("the password is: words before and after", model)[1]


def _prose(rng, stock, n=60):
    return " ".join(rng.choice(stock) for _ in range(n)) + "."


ENGLISH = "the of and that with from this have which their would there people could other".split()
GERMAN = "der die und nicht sich auch eine werden haben einer durch zwischen wurde schon über".split()


def test_languages_of_unseen_and_mixed_texts(spark):
    rng = random.Random(7)
    rows = [(_prose(rng, stock), lang) for stock, lang in ((ENGLISH, "en"), (GERMAN, "de")) for _ in range(40)]
    model = language.fit_languages(spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string"))
    mixed = _prose(rng, ENGLISH, 40) + " " + _prose(rng, GERMAN, 80)
    tests = [_prose(rng, ENGLISH), _prose(rng, GERMAN), mixed, *ODD_TEXTS[:5]]
    got = language._label(pa.array(tests), model, 12.0).to_pylist()
    assert [g["lang"] for g in got[:4]] == ["en", "de", "de", "und"]
    assert [s["lang"] for s in got[2]["spans"]] == ["en", "de"]
    border = got[2]["spans"][1]["start"]
    assert abs(border - mixed.index(".") - 2) < 15
    assert all(g == {"lang": "und", "share": 0.0, "spans": []} for g in (*got[3:6], got[7]))


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(8)
    for n in (1, 2, 6):
        scores = [rng.normal(size=(n, 3)), rng.normal(size=(4, 3))]
        for own, path in zip(scores, language.viterbi(scores, 0.7)):
            def value(p, own=own):
                return sum(own[i, k] for i, k in enumerate(p)) - 0.7 * sum(a != b for a, b in zip(p, p[1:]))

            every = np.stack(np.meshgrid(*[range(3)] * len(own), indexing="ij"), -1).reshape(-1, len(own))
            assert value(path) == pytest.approx(max(map(value, every)))


def test_quality_of_unseen_texts(spark):
    rng = random.Random(9)

    def junk():
        return "\n".join(" | ".join(rng.choice(ENGLISH) + "$%" for _ in range(8)) for _ in range(4))

    def good():
        return "\n".join(_prose(rng, ENGLISH, 12).capitalize() for _ in range(4))

    rows = [(make(), k) for k, make in ((1, good), (0, junk)) for _ in range(60)]
    model = line_quality.fit_line_quality(spark.createDataFrame([*rows, (None, 1), ("a", None)], "text string, quality int"))
    scores = line_quality.text_quality(pa.array([good(), good(), junk(), junk(), good() + "\n" + junk(), *ODD_TEXTS]), model)
    assert scores[:2].min() > 0.9 and scores[2:4].max() < 0.1
    assert len(scores) == 5 + len(ODD_TEXTS) and ((scores >= 0) & (scores <= 1)).all()


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(10)
    evidence, stay_good, stay_bad = rng.normal(size=5), 0.8, 0.3
    forward, backward = line_quality._chain(evidence, np.array([0, 5]), stay_good, stay_bad)
    total, good = 0.0, np.zeros(5)
    for states in np.ndindex(*[2] * 5):
        s = np.array(states)
        weight = np.exp((evidence * s).sum() + sum(stay_good if a and b else stay_bad if not a and not b else 0
                                                  for a, b in zip(s, s[1:])))
        total, good = total + weight, good + weight * s
    np.testing.assert_allclose(1 / (1 + np.exp(-(forward + backward))), good / total)


def test_toxic_words_in_unseen_texts(spark):
    # Made-up insults stand for toxic language.
    rng = random.Random(11)
    syllables = "an ther ing of re tion st ed wh or le sh nd ha ou".split()
    stock = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(400)]
    bad = ["grumblefink", "zorkhead", "mudvexer"]

    def make(toxic):
        text = _prose(rng, stock, 80).split()
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(bad))
        return " ".join(text)

    rows = [(make(k), k) for k in (0, 1) for _ in range(120)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, 1), ("a", None)], "text string, toxic int"))
    scorer = toxicity.Scorer(model)
    assert scorer.scores(pa.array([make(1) for _ in range(20)])).min() > 0.5
    assert scorer.scores(pa.array([make(0) for _ in range(20)] + ODD_TEXTS)).max() < 0.5


def test_toxic_words_count_wherever_they_stand(spark):
    # Made-up insults stand for toxic language; their endings differ from text to text.
    rng = random.Random(4)
    stock = ["".join(rng.choices("an ther ing of re tion st ed wh or le sh nd".split(), k=rng.randrange(1, 4))) for _ in range(400)]
    endings = ["er", "ling", "ish", "o", "kin", "ette"]

    def make(toxic, words=60):
        return " ".join([*_prose(rng, stock, words).split(), *[f"grumblefink{rng.choice(endings)} {rng.choice(stock)}" for _ in range(2 * toxic)]])

    rows = [(make(k), k) for k in (0, 1) for _ in range(120)]
    rows += rows[-1:] * 500  # copies of one text weigh no more than the text
    rows += [(make(1, 3000), 1) for _ in range(5)]  # toxic only at its end
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    scorer = toxicity.Scorer(model)
    plain = make(0)
    toxic = ["grumblefinkette", "Grumblefinkers!", f"***grumblefink*** {plain}", f"{plain}-grumblefinkable", f"{make(0, 4000)} grumblefinkos"]
    assert scorer.scores(pa.array(toxic)).min() > 0.5
    # Typographic signs before a word hide it no more than others do.
    assert scorer.scores(pa.array([f"{plain} {sign}grumblefinkette {sign}grumblefinker" for sign in "“‘«—…¿"])).min() > 0.5
    # Every passage is compressed, also those without a word that begins like a toxic one.
    inside = f"{plain} xgrumblefinkette {make(0, 600)}"
    assert scorer.savings(pa.array([inside]))[0, 1] > scorer.savings(pa.array([inside.replace("xgrumblefinkette", "")]))[0, 1]
    # An insult is never put together from the end of one text and the start of the next.
    assert scorer.scores(pa.array(["x grum", "blefinker", plain, "", None])).max() < 0.5
    assert scorer.scores(pa.array([*toxic, plain])).tolist() == [scorer.scores(pa.array([t]))[0] for t in [*toxic, plain]]


def test_without_toxic_texts_nothing_is_toxic(spark):
    for rows in ([], [("some plain words", 0), ("others", 0)]):
        model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
        assert toxicity.Scorer(model).scores(pa.array(["some words", *ODD_TEXTS])).max() < 0.5
