"""Physical plans: combine before shuffling, no pairwise joins, pruned scans."""

from __future__ import annotations

import re

import pytest

from stepwise.plans import advertising as ads
from stepwise.plans import examples as ex
from stepwise.plans import words

LAZY_JOBS = [words.tokenize, words.word_count, words.word_count_nonempty, words.word_count_by_source,
             words.vocabulary_stats, ads.clean_row_ids, ads.labeled_vectors, ads.holdout_loss,
             ads.mean_loss_by_market, ads.fit_per_market, ex.predict_sparse, ex.mean_loss, ex.mean_gradient]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_pairwise_joins_and_partial_aggregation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    aggregates = re.findall(r"HashAggregate\(keys=\[[^\]]*\], functions=\[([^\]]*)\]", plan)
    if any(aggregates):
        # Every aggregation is split into a per-task partial step and a final step.
        assert any("partial_" in a for a in aggregates)


def test_tokenising_runs_once_per_line(spark, small):
    plan = _plan(words.word_count(spark, small))
    assert plan.count("lower(") == 1 and plan.count("regexp_extract_all(") == 1


def test_scans_read_only_the_columns_used(spark, small):
    def read_schema(df):
        return re.findall(r"ReadSchema: (struct<[^ ]*>)", _plan(df))

    [schema] = read_schema(words.word_count(spark, small))
    assert schema == "struct<value:string>"
    [schema] = read_schema(ads.holdout_loss(spark, small))
    assert "market" not in schema
    [schema] = read_schema(ex.mean_loss(spark, small))
    assert schema == "struct<label:double,features:array<double>>"
