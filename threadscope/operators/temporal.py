"""Calendar series: zero-filled daily and hourly activity, peaks, trends, anomalies,
weekly growth and the weekday and hour-of-day rhythm.

Quiet days matter here: a community with no comments on a date must count 0 there, or
lags, means and slopes silently skip it. Zero-filling never uses a join of communities
with dates: the span of the whole archive comes from a global min/max (a scalar subquery),
each community row generates its own dates with `sequence`, and the real counts are added
on top by a union and a sum, which is one partially aggregated shuffle.

Windows used here are partitioned by community (at most one row per date of the span) or
run over at most 24 or 168 rows, so no task ever holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import (
    hour_number_to_timestamp,
    iso_weekday,
    utc_hour_number,
    week_start,
)
from threadscope.operators.activity import K, _chosen, total_by_date
from threadscope.operators.sql_common import with_typed
from threadscope.session import settled



def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _span(typed: DataFrame, column: Column) -> tuple[Column, Column]:
    """Earliest and latest value of a column, as scalar subqueries."""
    bounds = typed.select(column.alias("v"))
    return bounds.select(F.min("v")).scalar(), bounds.select(F.max("v")).scalar()


def daily_counts(typed: DataFrame) -> DataFrame:
    """Comments per community and date, read from the archive once and then kept."""
    return settled(typed.groupBy(*K, "date").agg(F.count(F.lit(1)).alias("n_comments")))


def daily_activity_filled(
    typed: DataFrame, names: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Comments per community and UTC date over the archive's whole span, 0 when silent.

    With `names`, only communities with those names are filled, but the span is still
    that of all comments.
    """
    counts = daily_counts(typed)
    lo, hi = _span(counts, F.col("date"))
    if names is not None:
        counts = _chosen(counts, names)
    zeros = (
        counts.select(*K)
        .distinct()
        .select(*K, F.explode(F.sequence(lo, hi)).alias("date"), _zero().alias("n_comments"))
    )
    return (
        counts.unionByName(zeros)
        .groupBy(*K, "date")
        .agg(F.sum("n_comments").alias("n_comments"))
    )


def hourly_activity_filled(
    typed: DataFrame, names: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Comments per community and UTC calendar hour over the archive's span, 0 when silent."""
    return hourly_numbers_filled(typed, names).select(
        *K, hour_number_to_timestamp("hour_number").alias("hour_start"), "n_comments"
    )


def hourly_numbers_filled(
    typed: DataFrame, names: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """As `hourly_activity_filled`, keyed by hours since the epoch (`hour_number`)."""
    hour_number = utc_hour_number("created_utc")
    counts = settled(
        typed.groupBy(*K, hour_number.alias("hour_number")).agg(F.count(F.lit(1)).alias("n_comments"))
    )
    lo, hi = _span(counts, F.col("hour_number"))
    if names is not None:
        counts = _chosen(counts, names)
    zeros = (
        counts.select(*K)
        .distinct()
        .select(*K, F.explode(F.sequence(lo, hi)).alias("hour_number"), _zero().alias("n_comments"))
    )
    return (
        counts.unionByName(zeros)
        .groupBy(*K, "hour_number")
        .agg(F.sum("n_comments").alias("n_comments"))
    )


def activity_peaks(typed: DataFrame) -> DataFrame:
    """Community-dates strictly busier than both the previous and the next date."""
    daily = daily_activity_filled(typed)
    order = Window.partitionBy(*K).orderBy("date")
    prev_n = F.lag("n_comments").over(order)
    next_n = F.lead("n_comments").over(order)
    return (
        daily.select("*", prev_n.alias("_prev"), next_n.alias("_next"))
        .where((F.col("n_comments") > F.col("_prev")) & (F.col("n_comments") > F.col("_next")))
        .select(*K, "date", "n_comments")
    )


def activity_trend(typed: DataFrame) -> DataFrame:
    """Least-squares slope of daily comments against the date, and the daily mean."""
    daily = daily_activity_filled(typed)
    return daily.groupBy(*K).agg(
        F.regr_slope(F.col("n_comments").cast("double"), F.unix_date("date").cast("double")).alias(
            "slope_per_day"
        ),
        F.avg("n_comments").alias("mean_per_day"),
    )


def activity_anomalies(typed: DataFrame, k: float = 3.0) -> DataFrame:
    """Community-dates above the community's daily mean plus `k` standard deviations."""
    daily = daily_activity_filled(typed)
    whole = Window.partitionBy(*K)
    mean = F.avg("n_comments").over(whole)
    std = F.stddev_pop("n_comments").over(whole)
    return (
        daily.select("*", mean.alias("mean_per_day"), std.alias("_std"))
        .where(
            (F.col("_std") > 0)
            & (F.col("n_comments") > F.col("mean_per_day") + F.lit(k) * F.col("_std"))
        )
        .select(
            *K,
            "date",
            "n_comments",
            "mean_per_day",
            ((F.col("n_comments") - F.col("mean_per_day")) / F.col("_std")).alias("z"),
        )
    )


def week_over_week_growth(typed: DataFrame) -> DataFrame:
    """Comments per Monday-to-Sunday week per community, zero-filled, with weekly growth."""
    week = week_start("date")
    counts = settled(
        typed.groupBy(*K, week.alias("week_start")).agg(F.count(F.lit(1)).alias("n_comments"))
    )
    lo, hi = _span(counts, F.col("week_start"))
    weeks = F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))
    zeros = counts.select(*K).distinct().select(
        *K, F.explode(weeks).alias("week_start"), _zero().alias("n_comments")
    )
    weekly = counts.unionByName(zeros).groupBy(*K, "week_start").agg(
        F.sum("n_comments").alias("n_comments")
    )
    prev_n = F.lag("n_comments").over(Window.partitionBy(*K).orderBy("week_start"))
    return weekly.select(*K, "week_start", "n_comments", prev_n.alias("prev_n")).withColumn(
        "growth",
        F.when(F.col("prev_n") != 0, F.col("n_comments") / F.col("prev_n") - 1),
    )


def weekday_profile(typed: DataFrame) -> DataFrame:
    """Mean comments per calendar date for each ISO weekday, weekends flagged."""
    per_date = total_by_date(typed)
    return (
        per_date.groupBy(iso_weekday("date").alias("iso_weekday"))
        .agg(F.count(F.lit(1)).alias("n_dates"), F.sum("n_comments").alias("n_comments"))
        .select(
            "iso_weekday",
            (F.col("iso_weekday") >= 6).alias("is_weekend"),
            "n_dates",
            "n_comments",
            (F.col("n_comments") / F.col("n_dates")).alias("mean_per_date"),
        )
        .orderBy("iso_weekday")
    )


def weekly_extremes(typed: DataFrame) -> DataFrame:
    """Busiest and quietest date of each Monday-to-Sunday week; earlier dates win ties."""
    per_date = total_by_date(typed)
    busiest = F.min(F.struct((-F.col("n_comments")).alias("k"), F.col("date").alias("d")))
    quietest = F.min(F.struct(F.col("n_comments").alias("k"), F.col("date").alias("d")))
    return (
        per_date.groupBy(week_start("date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_dates"),
            busiest.alias("_b"),
            quietest.alias("_q"),
        )
        .select(
            "week_start",
            "n_dates",
            F.col("_b.d").alias("busiest_date"),
            (-F.col("_b.k")).alias("busiest_n"),
            F.col("_q.d").alias("quietest_date"),
            F.col("_q.k").alias("quietest_n"),
        )
        .orderBy("week_start")
    )


def hour_totals_filled(typed: DataFrame) -> DataFrame:
    """All comments per UTC hour of day, all 24 hours present (0 when none)."""
    counts = typed.groupBy("hour").agg(F.count(F.lit(1)).alias("n_comments"))
    zeros = counts.agg(F.count(F.lit(1)).alias("_")).select(
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), _zero().alias("n_comments")
    )
    return counts.unionByName(zeros).groupBy("hour").agg(F.sum("n_comments").alias("n_comments"))


def hour_bands(typed: DataFrame, width: int = 11) -> DataFrame:
    """Comments in each run of `width` consecutive hours of day, wrapping past midnight."""
    if not 1 <= width <= 24:
        raise ValueError("width must be between 1 and 24")
    hours = hour_totals_filled(typed)
    start = F.pmod(F.col("hour") - F.col("_offset"), F.lit(24)).cast("int")
    bands = (
        hours.select("hour", "n_comments", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_offset"))
        .groupBy(start.alias("start_hour"))
        .agg(F.sum("n_comments").alias("n_comments"))
    )
    # Exactly 24 rows reach this unpartitioned window.
    everything = Window.partitionBy()
    quietest = F.min("n_comments").over(everything)
    busiest = F.max("n_comments").over(everything)
    return bands.select(
        "start_hour",
        "n_comments",
        F.when(quietest != 0, F.col("n_comments") / quietest).alias("ratio_to_quietest"),
        (F.col("n_comments") == busiest).alias("is_busiest"),
    ).orderBy("start_hour")


def hour_of_week_profile(typed: DataFrame) -> DataFrame:
    """Comments per ISO weekday and hour of day, with the mean per occurrence of the weekday."""
    dated = settled(typed.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("n_comments")))
    counts = dated.groupBy(iso_weekday("date").alias("iso_weekday"), "hour").agg(
        F.sum("n_comments").alias("n_comments")
    )
    lo, hi = _span(dated, F.col("date"))
    days = (
        dated.agg(F.count(F.lit(1)).alias("_"))
        .select(F.explode(F.sequence(lo, hi)).alias("date"))
        .groupBy(iso_weekday("date").alias("iso_weekday"))
        .agg(F.count(F.lit(1)).alias("n_dates"))
    )
    grid = days.select(
        "iso_weekday", "n_dates", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    # Both sides hold at most 168 rows.
    n = F.coalesce(F.col("n_comments"), _zero())
    return grid.join(counts, ["iso_weekday", "hour"], "left").select(
        "iso_weekday",
        "hour",
        n.alias("n_comments"),
        "n_dates",
        (n / F.col("n_dates")).alias("mean_per_date"),
    )


def hourly_share_vs_rest(typed: DataFrame, names: DataFrame | Sequence[str]) -> DataFrame:
    """A chosen community's hourly share of its comments beside the same share for all others."""
    every = settled(typed.groupBy(*K, "hour").agg(F.count(F.lit(1)).alias("n_comments")))
    counts = _chosen(every, names)
    zeros = counts.select(*K).distinct().select(
        *K, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), _zero().alias("n_comments")
    )
    filled = counts.unionByName(zeros).groupBy(*K, "hour").agg(
        F.sum("n_comments").alias("n_comments")
    )
    totals = every.groupBy("hour").agg(F.sum("n_comments").alias("_hour_all"))
    everything = every.select(F.sum("n_comments")).scalar()
    own_total = F.sum("n_comments").over(Window.partitionBy(*K))
    rest = everything - own_total
    # `totals` has at most 24 rows.
    return (
        filled.join(totals, "hour", "left")
        .select(
            *K,
            "hour",
            "n_comments",
            (F.col("n_comments") / own_total).alias("share"),
            F.when(rest != 0, (F.coalesce("_hour_all", _zero()) - F.col("n_comments")) / rest).alias(
                "rest_share"
            ),
        )
    )


_DAILY_FILLED_CTES = (
    "span AS (SELECT min(d) AS lo, max(d) AS hi FROM cb)",
    "ks AS (SELECT DISTINCT subreddit_id, subreddit FROM cb)",
    "grid AS (SELECT ks.subreddit_id, ks.subreddit, "
    "CAST(unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS DATE) AS d FROM ks, span)",
    "cnt AS (SELECT subreddit_id, subreddit, d, count(*) AS n FROM cb GROUP BY 1, 2, 3)",
    "daily AS (SELECT g.subreddit_id, g.subreddit, g.d, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n "
    "FROM grid g LEFT JOIN cnt USING (subreddit_id, subreddit, d))",
)

DAILY_ACTIVITY_FILLED_SQL = with_typed(
    "SELECT subreddit_id, subreddit, d AS date, n AS n_comments FROM daily", *_DAILY_FILLED_CTES
)
ACTIVITY_PEAKS_SQL = with_typed(
    "SELECT subreddit_id, subreddit, d AS date, n AS n_comments FROM ("
    "SELECT *, lag(n) OVER w AS p, lead(n) OVER w AS q FROM daily "
    "WINDOW w AS (PARTITION BY subreddit_id, subreddit ORDER BY d)) WHERE n > p AND n > q",
    *_DAILY_FILLED_CTES,
)
ACTIVITY_TREND_SQL = with_typed(
    "SELECT subreddit_id, subreddit, regr_slope(n, epoch(d) / 86400) AS slope_per_day, "
    "avg(n) AS mean_per_day FROM daily GROUP BY 1, 2",
    *_DAILY_FILLED_CTES,
)
ACTIVITY_ANOMALIES_SQL = with_typed(
    "SELECT subreddit_id, subreddit, d AS date, n AS n_comments, m AS mean_per_day, (n - m) / sd AS z "
    "FROM (SELECT *, avg(n) OVER w AS m, stddev_pop(n) OVER w AS sd FROM daily "
    "WINDOW w AS (PARTITION BY subreddit_id, subreddit)) WHERE sd > 0 AND n > m + 3 * sd",
    *_DAILY_FILLED_CTES,
)
WEEKDAY_PROFILE_SQL = with_typed(
    "SELECT CAST(isodow(d) AS INTEGER) AS iso_weekday, isodow(d) >= 6 AS is_weekend, "
    "count(*) AS n_dates, CAST(sum(n) AS BIGINT) AS n_comments, sum(n) / count(*) AS mean_per_date "
    "FROM per_date GROUP BY 1, 2",
    "span AS (SELECT min(d) AS lo, max(d) AS hi FROM cb)",
    "per_date AS (SELECT g.d, coalesce(x.n, 0) AS n FROM "
    "(SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span) g "
    "LEFT JOIN (SELECT d, count(*) AS n FROM cb GROUP BY 1) x ON g.d = x.d)",
)
WEEKLY_EXTREMES_SQL = with_typed(
    "SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS n_dates, "
    "arg_min(d, (-n, d)) AS busiest_date, CAST(max(n) AS BIGINT) AS busiest_n, "
    "arg_min(d, (n, d)) AS quietest_date, CAST(min(n) AS BIGINT) AS quietest_n FROM per_date GROUP BY 1",
    "span AS (SELECT min(d) AS lo, max(d) AS hi FROM cb)",
    "per_date AS (SELECT g.d, coalesce(x.n, 0) AS n FROM "
    "(SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span) g "
    "LEFT JOIN (SELECT d, count(*) AS n FROM cb GROUP BY 1) x ON g.d = x.d)",
)
HOUR_BANDS_SQL = with_typed(
    "SELECT start_hour, n_comments, CASE WHEN min(n_comments) OVER () = 0 THEN NULL "
    "ELSE n_comments / min(n_comments) OVER () END AS ratio_to_quietest, "
    "n_comments = max(n_comments) OVER () AS is_busiest FROM bands",
    "hrs AS (SELECT CAST(h AS INTEGER) AS h, coalesce(x.n, 0) AS n FROM range(24) r(h) "
    "LEFT JOIN (SELECT hod, count(*) AS n FROM cb GROUP BY 1) x ON x.hod = r.h)",
    "bands AS (SELECT CAST(s.s AS INTEGER) AS start_hour, CAST(sum(hrs.n) AS BIGINT) AS n_comments "
    "FROM range(24) s(s), range(11) o(o), hrs WHERE hrs.h = (s.s + o.o) % 24 GROUP BY 1)",
)
HOUR_OF_WEEK_PROFILE_SQL = with_typed(
    "SELECT w.wd AS iso_weekday, h.h AS hour, CAST(coalesce(x.n, 0) AS BIGINT) AS n_comments, "
    "w.n_dates, coalesce(x.n, 0) / w.n_dates AS mean_per_date FROM wds w CROSS JOIN "
    "(SELECT CAST(range AS INTEGER) AS h FROM range(24)) h "
    "LEFT JOIN (SELECT CAST(isodow(d) AS INTEGER) AS wd, hod, count(*) AS n FROM cb GROUP BY 1, 2) x "
    "ON x.wd = w.wd AND x.hod = h.h",
    "span AS (SELECT min(d) AS lo, max(d) AS hi FROM cb)",
    "wds AS (SELECT CAST(isodow(d) AS INTEGER) AS wd, count(*) AS n_dates FROM "
    "(SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM span) GROUP BY 1)",
)
WEEK_OVER_WEEK_GROWTH_SQL = with_typed(
    "SELECT subreddit_id, subreddit, wk AS week_start, n AS n_comments, p AS prev_n, "
    "CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE n / p - 1 END AS growth FROM ("
    "SELECT *, lag(n) OVER (PARTITION BY subreddit_id, subreddit ORDER BY wk) AS p FROM ("
    "SELECT g.subreddit_id, g.subreddit, g.wk, CAST(coalesce(x.n, 0) AS BIGINT) AS n FROM "
    "(SELECT ks.*, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS wk FROM ks, span) g "
    "LEFT JOIN (SELECT subreddit_id, subreddit, CAST(date_trunc('week', d) AS DATE) AS wk, count(*) AS n "
    "FROM cb GROUP BY 1, 2, 3) x USING (subreddit_id, subreddit, wk)))",
    "span AS (SELECT CAST(date_trunc('week', min(d)) AS DATE) AS lo, CAST(date_trunc('week', max(d)) AS DATE) AS hi FROM cb)",
    "ks AS (SELECT DISTINCT subreddit_id, subreddit FROM cb)",
)
HOURLY_ACTIVITY_FILLED_SQL = with_typed(
    "SELECT k.subreddit_id, k.subreddit, make_timestamp(CAST(g.hn * 3600 * 1000000 AS BIGINT)) AS hour_start, "
    "CAST(coalesce(x.n, 0) AS BIGINT) AS n_comments FROM ks k "
    "CROSS JOIN (SELECT unnest(generate_series(lo, hi)) AS hn FROM span) g "
    "LEFT JOIN (SELECT subreddit_id, subreddit, floor(t / 3600) AS hn, count(*) AS n FROM cb GROUP BY 1, 2, 3) x "
    "ON x.subreddit_id = k.subreddit_id AND x.subreddit = k.subreddit AND x.hn = g.hn",
    "span AS (SELECT CAST(floor(min(t) / 3600) AS BIGINT) AS lo, CAST(floor(max(t) / 3600) AS BIGINT) AS hi FROM cb)",
    "ks AS (SELECT DISTINCT subreddit_id, subreddit FROM cb WHERE subreddit IN (SELECT subreddit FROM schedule))",
)
HOURLY_SHARE_VS_REST_SQL = with_typed(
    "SELECT k.subreddit_id, k.subreddit, h.h AS hour, CAST(coalesce(x.n, 0) AS BIGINT) AS n_comments, "
    "coalesce(x.n, 0) / k.tot AS share, CASE WHEN a.alln - k.tot = 0 THEN NULL "
    "ELSE (coalesce(ah.n, 0) - coalesce(x.n, 0)) / (a.alln - k.tot) END AS rest_share "
    "FROM ks k CROSS JOIN (SELECT CAST(range AS INTEGER) AS h FROM range(24)) h CROSS JOIN a "
    "LEFT JOIN (SELECT subreddit_id, subreddit, hod, count(*) AS n FROM cb GROUP BY 1, 2, 3) x "
    "ON x.subreddit_id = k.subreddit_id AND x.subreddit = k.subreddit AND x.hod = h.h "
    "LEFT JOIN (SELECT hod, count(*) AS n FROM cb GROUP BY 1) ah ON ah.hod = h.h",
    "ks AS (SELECT subreddit_id, subreddit, count(*) AS tot FROM cb "
    "WHERE subreddit IN (SELECT subreddit FROM schedule) GROUP BY 1, 2)",
    "a AS (SELECT count(*) AS alln FROM cb)",
)
