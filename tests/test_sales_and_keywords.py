"""The sales model, exact ranks and the sources' telling words against plain versions."""

from __future__ import annotations

import math
import random
import re
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwise.operators.ranks import median, value_at_rank
from stepwise.operators.wordcount import telling_words
from stepwise.plans import advertising, words
from tests.conftest import assert_matches_sql, duck_views


@pytest.mark.parametrize("values", [
    [random.Random(1).gauss(0, 9) for _ in range(4001)], [3.0] * 900 + [1.0] * 50 + [4.5] * 950, list(range(1000)), [7], [2, 1]])
def test_ranks_are_exact_whatever_is_sorted_at_once(spark, values):
    rows = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(5)
    assert median(rows, "x") == statistics.median(values)
    for rank in {1, len(values), -(-3 * len(values) // 4)}:
        assert value_at_rank(rows, "x", rank, few=10) == sorted(values)[rank - 1]
    with pytest.raises(ValueError):
        value_at_rank(rows, "x", len(values) + 1)


def _plain_sales_model(rows: list[tuple]) -> tuple:
    """Row-by-row version: (weights, intercept, steps, train, test and error rows, hold-out loss)."""
    valid = []
    for raw, *numbers in rows:
        number = re.fullmatch(r"[+-]?\d+", (raw or "").replace('"', ""))
        if number and all(v is not None for v in numbers) and -2 ** 31 <= int(number[0]) < 2 ** 31:
            valid.append((int(number[0]), *map(float, numbers)))
    limits = [10 * statistics.median([r[j] for r in valid if math.isfinite(r[j])]) for j in (1, 2, 3)]
    good = sorted(r for r in valid if all(map(math.isfinite, r)) and all(0 <= v <= m for v, m in zip(r[1:4], limits)))
    cutoff = good[-(-3 * len(good) // 4) - 1][0]
    train, test = (np.array([r[1:] for r in good if (r[0] <= cutoff) == side]).reshape(-1, 4) for side in (True, False))
    mean, sd = train[:, :3].mean(axis=0), train[:, :3].std(axis=0)
    x, y = (train[:, :3] - mean) / sd, train[:, 3]
    w, b, before = np.zeros(3), 0.0, None
    for t in range(1, 1001):
        apart = x @ w + b - y
        loss = 0.5 * np.mean(apart ** 2)
        if before is not None and abs((before - loss) / before) < 0.001:
            t -= 1
            break
        before = loss
        w, b = w - 0.1 / t ** 0.5 * x.T @ apart / len(y), b - 0.1 / t ** 0.5 * apart.mean()
    w = w / sd
    b -= w @ mean
    return (*w, b, t, len(train), len(test), len(valid) - len(good), 0.5 * np.mean((test[:, :3] @ w + b - test[:, 3]) ** 2))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_the_sales_model_equals_a_row_by_row_fit(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = duck_views(data).execute("SELECT row_id, tv, radio, newspaper, sales FROM ad_spend").fetchall()
    [got] = advertising.ad_sales_model(spark, data).collect()
    want = _plain_sales_model(rows)
    assert tuple(got)[4:8] == want[4:8]
    np.testing.assert_allclose([*got[:4], got[8]], [*want[:4], want[8]], rtol=1e-8)


def test_a_channel_in_other_units_changes_only_its_weight(spark, small):
    folders = [tempfile.mkdtemp(prefix="ads-") for _ in range(2)]
    rows = spark.read.parquet(f"{small}/ad_spend.parquet")
    quarantine = folders[0] + "/left-out"
    for folder, factor in zip(folders, (1, 100)):
        rows.withColumn("tv", F.col("tv") * factor).write.parquet(f"{folder}/ad_spend.parquet")
    [a], [b] = (advertising.ad_sales_model(spark, folder, quarantine if factor == 1 else None).collect()
                for folder, factor in zip(folders, (1, 100)))
    assert a["w_tv"] == pytest.approx(100 * b["w_tv"], rel=1e-9)
    np.testing.assert_allclose(a[1:], b[1:], rtol=1e-9)
    assert spark.read.parquet(quarantine).count() == rows.count() - a["train_rows"] - a["test_rows"]


def test_keywords_equal_their_sql(spark, small, odd):
    for data in (small, odd):
        assert_matches_sql(words.source_keywords(spark, data), duck_views(data), words.SOURCE_KEYWORDS_SQL)


def test_keyword_ties_and_words_found_everywhere(spark):
    counts = [("a", "the", 50), ("b", "the", 9), ("a", "y", 2), ("a", "x", 2), ("a", "z", 3), ("b", "w", 1)]
    got = telling_words(spark.createDataFrame(counts, "source string, word string, n long"), 3).orderBy("source", "rank").collect()
    assert [tuple(r)[:3] for r in got] == [("a", 1, "z"), ("a", 2, "x"), ("a", 3, "y"), ("b", 1, "w"), ("b", 2, "the")]
    assert got[4]["score"] == 0 and got[0]["score"] == round(3 * math.log(2), 6)
