"""Calendar series and event responses against DuckDB queries stating the expected results."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from threadscope.operators import events, temporal
from threadscope.plans import jobs

CASES = [
    (jobs.daily_activity_filled, temporal.DAILY_ACTIVITY_FILLED_SQL),
    (jobs.hourly_activity_filled, temporal.HOURLY_ACTIVITY_FILLED_SQL),
    (jobs.activity_peaks, temporal.ACTIVITY_PEAKS_SQL),
    (jobs.activity_trend, temporal.ACTIVITY_TREND_SQL),
    (jobs.activity_anomalies, temporal.ACTIVITY_ANOMALIES_SQL),
    (jobs.week_over_week_growth, temporal.WEEK_OVER_WEEK_GROWTH_SQL),
    (jobs.weekday_profile, temporal.WEEKDAY_PROFILE_SQL),
    (jobs.weekly_extremes, temporal.WEEKLY_EXTREMES_SQL),
    (jobs.hour_bands, temporal.HOUR_BANDS_SQL),
    (jobs.hour_of_week_profile, temporal.HOUR_OF_WEEK_PROFILE_SQL),
    (jobs.hourly_share_vs_rest, temporal.HOURLY_SHARE_VS_REST_SQL),
    (jobs.event_day_response, events.EVENT_DAY_RESPONSE_SQL),
    (jobs.event_hour_response, events.EVENT_HOUR_RESPONSE_SQL),
    (jobs.event_peak_offset, events.EVENT_PEAK_OFFSET_SQL),
    (jobs.event_author_turnout, events.EVENT_AUTHOR_TURNOUT_SQL),
    (jobs.event_effect_regression, events.EVENT_EFFECT_REGRESSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, rel_tol=1e-5)


def test_regression_matches_least_squares(spark, sf_small):
    daily = jobs.daily_activity_filled(spark, sf_small).toPandas()
    sched = spark.read.parquet(f"{sf_small}/schedule.parquet").toPandas()
    got = {
        (r.subreddit_id, r.subreddit): r
        for r in jobs.event_effect_regression(spark, sf_small).collect()
    }
    import pandas as pd

    event_dates = set()
    for name, utc in sched[["subreddit", "event_utc"]].drop_duplicates().itertuples(index=False):
        event_dates.add((name, (pd.Timestamp(utc, unit="s") + pd.Timedelta(days=1)).date()))
    expected = {}
    for (sid, name), grp in daily[daily.subreddit.isin(sched.subreddit)].groupby(
        ["subreddit_id", "subreddit"]
    ):
        after = np.array([1.0 if (name, d) in event_dates else 0.0 for d in grp.date])
        wd = np.array([d.isoweekday() for d in grp.date])
        cols = [np.ones(len(grp)), after] + [(wd == k).astype(float) for k in range(2, 8)]
        x = np.column_stack(cols)
        if np.linalg.matrix_rank(x) < x.shape[1]:
            continue
        beta, *_ = np.linalg.lstsq(x, grp.n_comments.to_numpy(float), rcond=None)
        expected[(sid, name)] = (beta[1], beta[0], len(grp), int(after.sum()))
    assert set(got) == set(expected)
    for key, (effect, intercept, n_dates, n_event_days) in expected.items():
        row = got[key]
        assert row.effect == pytest.approx(effect, rel=1e-6, abs=1e-6)
        assert row.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        assert (row.n_dates, row.n_event_days) == (n_dates, n_event_days)
