"""Every job that has reference SQL agrees with it on the small tables and the odd copy."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, assert_same_rows, duck_views
from stepwise.plans import advertising as ads
from stepwise.plans import examples as ex
from stepwise.plans import words

JOBS = [
    (words.tokenize, words.TOKENS_WITH_EMPTY_SQL),
    (words.tokenize_nonempty, words.NONEMPTY_TOKENS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_nonempty, words.NONEMPTY_WORD_COUNT_SQL),
    (words.word_count_by_source, words.WORD_COUNT_BY_SOURCE_SQL),
    (words.vocabulary_stats, words.VOCABULARY_STATS_SQL),
    (ads.clean_row_ids, ads.CLEAN_ROW_IDS_SQL),
    (ads.ad_rows_quarantine, ads.AD_QUARANTINE_SQL),
    (ads.holdout_split, ads.HOLDOUT_SPLIT_SQL),
    (ads.predict_ad_spend, ads.PREDICT_AD_SPEND_SQL),
    (ads.holdout_loss, ads.HOLDOUT_LOSS_SQL),
    (ads.mean_loss_by_market, ads.MEAN_LOSS_BY_MARKET_SQL),
    (ex.dense_examples_validate, ex.DENSE_VALIDATE_SQL),
    (ex.sparse_examples_validate, ex.SPARSE_VALIDATE_SQL),
    (ex.predict_dense, ex.PREDICT_DENSE_SQL),
    (ex.predict_sparse, ex.PREDICT_SPARSE_SQL),
    (ex.mean_loss, ex.MEAN_LOSS_SQL),
    (ex.mean_gradient, ex.MEAN_GRADIENT_SQL),
    (ex.mean_gradient_sparse, ex.MEAN_GRADIENT_SPARSE_SQL),
    (ex.gd_step, ex.GD_STEP_SQL),
    (ex.fit_fixed, ex.FIT_FIXED_SQL),
    (ex.fit_converge, ex.FIT_CONVERGE_SQL),
    (ex.fit_l2, ex.FIT_L2_SQL),
    (ex.fit_l1, ex.FIT_L1_SQL),
    (ex.fit_l2_converge, ex.FIT_L2_CONVERGE_SQL),
    (ex.fit_l1_converge, ex.FIT_L1_CONVERGE_SQL),
    (ex.fit_schedule, ex.FIT_SCHEDULE_SQL),
    (ex.fit_xu_schedule, ex.FIT_XU_SCHEDULE_SQL),
    (ex.fit_custom_update, ex.FIT_CUSTOM_UPDATE_SQL),
    (ex.fit_warm_start, ex.FIT_WARM_START_SQL),
    (ex.fit_custom_loss, ex.FIT_CUSTOM_LOSS_SQL),
    (ex.fit_loss_trace, ex.FIT_LOSS_TRACE_SQL),
    (ex.lasso_path, ex.LASSO_PATH_SQL),
    (ex.fit_restart_after_stop, ex.FIT_RESTART_SQL),
    (ex.fit_sparse, ex.FIT_SPARSE_SQL),
    (ex.fit_sparse_l1, ex.FIT_SPARSE_L1_SQL),
]


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    folder = request.getfixturevalue(request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    assert_matches_sql(job(spark, folder), con, sql, rel=1e-9, abs_=1e-9)


def test_labeled_vectors_match_sql(spark, tables):
    folder, con = tables
    got = [(r["label"], tuple(r["features"])) for r in ads.labeled_vectors(spark, folder).collect()]
    want = [(label, tuple(f)) for label, f in con.execute(ads.LABELED_VECTORS_SQL).fetchall()]
    assert_same_rows(got, want)


def test_regression_from_rows_matches_sql(spark, tables):
    from stepwise.operators.advertising import valid_rows
    folder, con = tables
    result = ads.regression_result(valid_rows(spark.read.parquet(f"{folder}/ad_spend.parquet")))
    [want] = con.execute(ads.REGRESSION_HOLDOUT_SQL).fetchall()
    assert_same_rows([tuple(result.values())], [want])


def test_per_market_matches_sql_where_the_loss_stays_above_rounding(spark, medium):
    """Markets with a handful of rows are fitted almost exactly; their loss then falls
    to rounding level and the stopping step is decided by rounding, so only markets
    whose fit stays well above that are compared value for value."""
    folder, con = medium, duck_views(medium)
    got = {(r["market"], r["coef"]): r for r in ads.fit_per_market(spark, folder).collect()}
    want = con.execute(ads.FIT_PER_MARKET_SQL).fetchall()
    compared = 0
    for market, coef, value, steps, rows in want:
        mine = got[(market, coef)]
        assert mine["rows"] == rows
        if rows >= 30 and abs(value) < 1e6:
            assert mine["steps"] == steps, market
            assert abs(mine["value"] - value) <= 1e-6 * max(1.0, abs(value)), (market, coef)
            compared += 1
    assert compared > 0
    assert {m for m, _ in got} == {m for m, *_ in want}
