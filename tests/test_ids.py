"""Row ids: quotes deleted, optional sign and ASCII digits, 32-bit range, no trimming."""

from __future__ import annotations

from stepwise.functions.ids import row_id_int
from stepwise.operators.advertising import clean_row_ids, holdout_split, quarantine, valid_rows

# Raw row ids made up for the test, including deliberately malformed ones.
CASES = {
    '"17"': 17, "17": 17, '1"7': 17, "+17": 17, "-0": 0, "0000017": 17, " 17": None, "17 ": None,
    "12.0": None, "1e3": None, "": None, '""': None, "n/a": None, "#REF!": None, "-": None,
    "2147483647": 2147483647, "2147483648": None, "-2147483648": -2147483648,
    "99999999999": None, "17\n": None, "٣": None,
}


def test_row_id_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES] + [(None,)], "row_id string")
    got = {r["row_id"]: r["id"] for r in df.select("row_id", row_id_int("row_id").alias("id")).collect()}
    assert got == {**CASES, None: None}


def test_clean_row_ids_distinct_exact(spark):
    df = spark.createDataFrame([('"17"',), ("17",), ("17",), (None,), ("x",)], "row_id string")
    got = sorted(map(tuple, clean_row_ids(df).collect()), key=repr)
    assert got == sorted([('"17"', 17), ("17", 17), ("x", None)], key=repr)


ADS = "row_id string, market string, tv double, radio double, newspaper double, sales double"


def test_split_and_quarantine_law(spark):
    # Made-up advertising rows with a bad id, missing values and an outlier.
    rows = [('"1"', "M", 1.0, 2.0, 3.0, 4.0), ("151", "M", 1.0, 2.0, 3.0, 4.0),
            ("151", "M", 1.0, 2.0, 3.0, 4.0), ("x", "M", 1.0, 2.0, 3.0, 4.0),
            ("2", "N", None, 2.0, 3.0, 4.0), (None, "N", 1.0, 2.0, 3.0, None),
            ("3", "N", 1e6, -2.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, ADS)
    sides = sorted((r["id"], r["side"]) for r in holdout_split(df, 150).collect())
    assert sides == [(1, "train"), (3, "train"), (151, "test"), (151, "test")]
    reasons = sorted((r["row_id"] or "", r["reason"]) for r in quarantine(df).collect())
    assert reasons == [("", "bad_id"), ("2", "missing_value"), ("x", "bad_id")]
    assert valid_rows(df).count() + quarantine(df).count() == df.count()
