"""How activity moves around known events (episode airings, premieres).

Events are the distinct (subreddit, event_utc) rows of a schedule, matched to communities
by exact name. The schedule is a small catalog, which Spark
broadcasts by its size; each event is expanded to its offsets (days or hours around it) so the join to
the zero-filled activity series is a plain equi-join on (name, date) or (name, hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.columns import iso_weekday, utc_date, utc_hour_number
from threadscope.operators.activity import K
from threadscope.operators.sql_common import with_typed
from threadscope.operators.temporal import daily_activity_filled, hourly_numbers_filled
from threadscope.session import settled

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def distinct_events(schedule: DataFrame) -> DataFrame:
    """One row per (subreddit, event_utc); a repeated announcement counts once."""
    return schedule.select("subreddit", "event_utc").distinct()


def _event_days(schedule: DataFrame, radius: int) -> DataFrame:
    events = distinct_events(schedule)
    return events.select(
        "subreddit",
        "event_utc",
        F.explode(F.sequence(F.lit(-radius), F.lit(radius))).alias("day_offset"),
    ).withColumn("date", F.date_add(utc_date("event_utc"), F.col("day_offset")))


def event_day_response(typed: DataFrame, schedule: DataFrame, radius: int = 3) -> DataFrame:
    """Mean daily comments at each day offset around events, against the community's mean."""
    daily = daily_activity_filled(typed, schedule)
    around = daily.join(_event_days(schedule, radius), ["subreddit", "date"])
    per_offset = around.groupBy(*K, "day_offset").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("n_comments").alias("mean_comments")
    )
    means = daily.groupBy(*K).agg(F.avg("n_comments").alias("_mean"))
    return per_offset.join(means, K).select(
        *K,
        F.col("day_offset").cast("int").alias("day_offset"),
        "n_events",
        "mean_comments",
        F.when(F.col("_mean") != 0, F.col("mean_comments") / F.col("_mean")).alias("lift"),
    )


def event_newcomer_retention(
    typed: DataFrame, schedule: DataFrame, window_days: int = 3, return_days: int = 14
) -> DataFrame:
    """Whether people who join a scheduled community within `window_days` of an event come back,
    beside those who join it at other times: subreddit_id, subreddit, from_event, n_newcomers,
    n_returned and return_rate.

    People join with their first comment in a community, and return if they comment there later
    than `window_days` and up to `return_days` after that. Those who join too late for that to be
    judged are left out. Comments are reduced to the first and last of each author and day before
    authors are looked at, so a placeholder account is a few rows like any other author."""
    window, within = window_days * SECONDS_PER_DAY, return_days * SECONDS_PER_DAY
    starts = schedule.groupBy("subreddit").agg(F.collect_set("event_utc").alias("starts"))
    at = F.col("created_utc")
    days = (
        typed.where(F.col("author").isNotNull())
        .join(starts.select("subreddit"), "subreddit", "left_semi")
        .groupBy(*K, "author", F.floor(at / SECONDS_PER_DAY).alias("day_number"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
    )
    # The time of return is at least as long as a day, so a day that it cuts holds a comment in it
    # only if the day's first or last one is.
    back = lambda time: (time > F.col("joined") + window) & (time <= F.col("joined") + within)
    newcomers = (
        days.withColumn("joined", F.min("first").over(Window.partitionBy(*K, "author")))
        .groupBy(*K, "author", "joined")
        .agg(F.max((back(F.col("first")) | back(F.col("last"))).cast("int")).alias("returned"))
    )
    end = typed.agg(F.max("created_utc").alias("end")).scalar()
    from_event = F.exists("starts", lambda s: (F.col("joined") >= s) & (F.col("joined") < s + window))
    return (
        newcomers.where(F.col("joined") + within <= end)
        .join(starts, "subreddit")
        .groupBy(*K, from_event.alias("from_event"))
        .agg(F.count("*").alias("n_newcomers"), F.sum("returned").alias("n_returned"))
        .withColumn("return_rate", F.col("n_returned") / F.col("n_newcomers"))
    )


def event_author_turnout(typed: DataFrame, schedule: DataFrame, radius: int = 3) -> DataFrame:
    """Distinct authors of each scheduled community on the days around its events,
    against its mean daily distinct authors over the archive's span.

    The author-level companion of `event_day_response`: it separates a burst of comments
    by the regulars from a burst of people who only show up for the event.
    """
    span = settled(typed.agg(F.min("date").alias("lo"), F.max("date").alias("hi")))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    chosen = typed.join(schedule.select("subreddit").distinct(), "subreddit", "left_semi")
    authors = settled(
        chosen.groupBy(*K, "date").agg(F.count_distinct("author").alias("n_authors"))
    )
    zeros = authors.select(*K).distinct().select(
        *K, F.explode(F.sequence(lo, hi)).alias("date"), F.lit(0).cast("bigint").alias("n_authors")
    )
    daily = authors.unionByName(zeros).groupBy(*K, "date").agg(F.sum("n_authors").alias("n_authors"))
    around = daily.join(_event_days(schedule, radius), ["subreddit", "date"])
    per_offset = around.groupBy(*K, "day_offset").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("n_authors").alias("mean_authors")
    )
    means = daily.groupBy(*K).agg(F.avg("n_authors").alias("_mean"))
    return per_offset.join(means, K).select(
        *K,
        F.col("day_offset").cast("int").alias("day_offset"),
        "n_events",
        "mean_authors",
        F.when(F.col("_mean") != 0, F.col("mean_authors") / F.col("_mean")).alias("lift"),
    )


def event_hour_response(typed: DataFrame, schedule: DataFrame, radius: int = 6) -> DataFrame:
    """Mean hourly comments at each hour offset around events' start, against the same
    hours of day in general."""
    hourly = hourly_numbers_filled(typed, schedule).withColumn(
        "hod", F.pmod(F.col("hour_number"), F.lit(24)).cast("int")
    )
    by_hod = hourly.groupBy(*K, "hod").agg(F.avg("n_comments").alias("_b"))
    events = distinct_events(schedule).select(
        "subreddit",
        F.explode(F.sequence(F.lit(-radius), F.lit(radius))).alias("hour_offset"),
        utc_hour_number("event_utc").alias("_event_hour"),
    )
    events = events.withColumn("hour_number", F.col("_event_hour") + F.col("hour_offset"))
    around = hourly.join(events, ["subreddit", "hour_number"]).join(
        by_hod, [*K, "hod"]
    )
    return around.groupBy(*K, "hour_offset").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg("n_comments").alias("mean_comments"),
        F.avg("_b").alias("_baseline"),
    ).select(
        *K,
        F.col("hour_offset").cast("int").alias("hour_offset"),
        "n_events",
        "mean_comments",
        F.when(F.col("_baseline") != 0, F.col("mean_comments") / F.col("_baseline")).alias("lift"),
    )


def event_peak_offset(typed: DataFrame, schedule: DataFrame, radius: int = 3) -> DataFrame:
    """For each event, the day offset of its community's busiest date within `radius`."""
    daily = daily_activity_filled(typed, schedule)
    around = daily.join(_event_days(schedule, radius), ["subreddit", "date"])
    # Smallest (-count, offset): the greatest count, then the earliest offset.
    peak = F.min(F.struct((-F.col("n_comments")).alias("k"), F.col("day_offset").alias("o")))
    return around.groupBy(*K, "event_utc").agg(
        peak.alias("_p"), F.count(F.lit(1)).cast("int").alias("n_days")
    ).select(
        *K,
        "event_utc",
        F.col("_p.o").cast("int").alias("peak_offset"),
        (-F.col("_p.k")).alias("peak_n"),
        "n_days",
    )


def event_effect_regression(typed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Extra daily comments on the day after an event, controlling for weekday.

    Fits n = intercept + effect * after_event + one coefficient per ISO weekday 2..7 by
    ordinary least squares for each community. With weekday effects in the model, the
    effect equals the slope of within-weekday deviations of the count on within-weekday
    deviations of the event flag (Frisch-Waugh-Lovell), so the fit is a few grouped sums
    rather than a matrix solve. A community whose span misses a weekday, or whose event
    flag is constant within every weekday, has a rank-deficient design and gives no row.
    """
    daily = daily_activity_filled(typed, schedule)
    day_after = distinct_events(schedule).select(
        "subreddit", F.date_add(utc_date("event_utc"), 1).alias("date"), F.lit(1).alias("_flag")
    ).distinct()
    rows = daily.join(day_after, ["subreddit", "date"], "left").select(
        *K,
        "date",
        F.col("n_comments").cast("double").alias("y"),
        F.coalesce(F.col("_flag"), F.lit(0)).cast("double").alias("x"),
        iso_weekday("date").alias("wd"),
    )
    cell = Window.partitionBy(*K, "wd")
    rows = rows.select(
        "*", F.avg("y").over(cell).alias("_my"), F.avg("x").over(cell).alias("_mx")
    )
    dx = F.col("x") - F.col("_mx")
    dy = F.col("y") - F.col("_my")
    fit = rows.groupBy(*K).agg(
        F.sum(dx * dy).alias("_sxy"),
        F.sum(dx * dx).alias("_sxx"),
        F.count_distinct("wd").alias("_n_wd"),
        F.count(F.lit(1)).alias("n_dates"),
        F.sum("x").cast("bigint").alias("n_event_days"),
        F.max(F.when(F.col("wd") == 1, F.col("_my"))).alias("_my1"),
        F.max(F.when(F.col("wd") == 1, F.col("_mx"))).alias("_mx1"),
    )
    effect = F.col("_sxy") / F.col("_sxx")
    return fit.where((F.col("_n_wd") == 7) & (F.col("_sxx") > 1e-9)).select(
        *K,
        effect.alias("effect"),
        (F.col("_my1") - effect * F.col("_mx1")).alias("intercept"),
        "n_dates",
        "n_event_days",
    )


def event_spillover(typed: DataFrame, schedule: DataFrame, window_hours: int = 24) -> DataFrame:
    """Comments of every other community while events of a scheduled one are fresh, against its
    part in all comments of that time: n_total, n_comments, expected, lift and z_score.

    Comments are first counted by stretches of time that no window's edge divides: whole hours, cut
    where an edge falls inside them. Only these counts, not comments, meet the events."""
    events = distinct_events(schedule).where("subreddit is not null and event_utc is not null")
    span = F.lit(window_hours * SECONDS_PER_HOUR)
    edges = (
        events.select(F.explode(F.array(F.col("event_utc"), F.col("event_utc") + span)).alias("edge"))
        .groupBy(utc_hour_number("edge").alias("hour_number"))
        .agg(F.collect_set("edge").alias("edges"))
    )
    last_edge = F.array_max(F.filter("edges", lambda edge: edge <= F.col("created_utc")))
    hour_start = (F.col("hour_number") * SECONDS_PER_HOUR).cast("bigint")
    counts = settled(
        typed.select(*K, "created_utc", utc_hour_number("created_utc").alias("hour_number"))
        .join(edges, "hour_number", "left")
        .groupBy(*K, "hour_number", F.greatest(hour_start, last_edge).alias("stretch"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ends = F.col("event_utc") + span
    fresh = (
        events.select(
            F.col("subreddit").alias("event_subreddit"),
            "event_utc",
            F.explode(F.sequence(utc_hour_number("event_utc"), utc_hour_number(ends))).alias("hour_number"),
        )
        .join(counts.select("hour_number", "stretch").distinct(), "hour_number")
        .where((F.col("stretch") >= F.col("event_utc")) & (F.col("stretch") < ends))
        .select("event_subreddit", "hour_number", "stretch")
        .distinct()
    )
    elsewhere = ~F.col("subreddit").eqNullSafe(F.col("event_subreddit"))
    during = counts.join(fresh, ["hour_number", "stretch"]).select("event_subreddit", *K, F.lit(0).alias("n_total"), "n")
    # The schedule is a catalog of at most a few hundred rows, and the report has a row for each of
    # its communities and every other one.
    scheduled = events.agg(F.collect_set("subreddit")).scalar()
    totals = (
        counts.groupBy(*K)
        .agg(F.sum("n").alias("n_total"))
        .select(F.explode(scheduled).alias("event_subreddit"), *K, "n_total", F.lit(0).alias("n"))
    )
    both = totals.unionByName(during).where(elsewhere).groupBy("event_subreddit", *K)
    pairs = both.agg(F.sum("n_total").alias("n_total"), F.sum("n").alias("n_comments"))
    # One row per community.
    event = Window.partitionBy("event_subreddit")
    share = F.sum("n_comments").over(event) / F.sum("n_total").over(event)
    deviation = F.sqrt(F.col("expected") * (1 - F.col("share")))
    return (
        pairs.withColumn("share", share)
        .withColumn("expected", F.col("n_total") * F.col("share"))
        .select(
            "event_subreddit",
            *K,
            "n_total",
            "n_comments",
            "expected",
            F.when(F.col("expected") > 0, F.col("n_comments") / F.col("expected")).alias("lift"),
            F.when(deviation > 0, (F.col("n_comments") - F.col("expected")) / deviation).alias("z_score"),
        )
    )


EVENT_SPILLOVER_SQL = with_typed(
    """
SELECT event_subreddit, subreddit_id, subreddit, n_total, n_comments, n_total * share AS expected,
       n_comments / nullif(n_total * share, 0) AS lift,
       (n_comments - n_total * share) / nullif(sqrt(n_total * share * (1 - share)), 0) AS z_score
FROM (SELECT *, sum(n_comments) OVER w / sum(n_total) OVER w AS share FROM counted WINDOW w AS (PARTITION BY event_subreddit))
""",
    "marked AS (SELECT e.subreddit AS event_subreddit, cb.subreddit_id, cb.subreddit, EXISTS (SELECT 1 FROM schedule s "
    "WHERE s.subreddit = e.subreddit AND t >= s.event_utc AND t < s.event_utc + 24 * 3600) AS fresh "
    "FROM cb, (SELECT DISTINCT subreddit FROM schedule) e WHERE cb.subreddit IS DISTINCT FROM e.subreddit)",
    "counted AS (SELECT event_subreddit, subreddit_id, subreddit, count(*) AS n_total, "
    "count(*) FILTER (WHERE fresh) AS n_comments FROM marked GROUP BY 1, 2, 3)",
)


_EVENT_DAILY_CTES = (
    "span AS (SELECT min(d) AS lo, max(d) AS hi FROM cb)",
    "ks AS (SELECT DISTINCT subreddit_id, subreddit FROM cb WHERE subreddit IN (SELECT subreddit FROM schedule))",
    "daily AS (SELECT g.subreddit_id, g.subreddit, g.d, CAST(coalesce(x.n, 0) AS BIGINT) AS n FROM "
    "(SELECT ks.*, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM ks, span) g "
    "LEFT JOIN (SELECT subreddit_id, subreddit, d, count(*) AS n FROM cb GROUP BY 1, 2, 3) x "
    "USING (subreddit_id, subreddit, d))",
    "ev AS (SELECT DISTINCT subreddit, event_utc, "
    "DATE '1970-01-01' + CAST(floor(event_utc / 86400) AS INTEGER) AS ed FROM schedule)",
    "offs AS (SELECT CAST(range AS INTEGER) AS o FROM range(-3, 4))",
    "around AS (SELECT daily.*, ev.event_utc, offs.o FROM daily JOIN ev ON daily.subreddit = ev.subreddit "
    "JOIN offs ON daily.d = ev.ed + offs.o)",
)

EVENT_NEWCOMER_RETENTION_SQL = with_typed(
    """
SELECT subreddit_id, subreddit, from_event, count(*) AS n_newcomers, count(*) FILTER (WHERE returned) AS n_returned,
       count(*) FILTER (WHERE returned) / count(*) AS return_rate
FROM judged GROUP BY 1, 2, 3
""",
    "joined AS (SELECT subreddit_id, subreddit, author, min(t) AS j FROM cb "
    "WHERE author IS NOT NULL AND subreddit IN (SELECT subreddit FROM schedule) GROUP BY 1, 2, 3)",
    "judged AS (SELECT subreddit_id, subreddit, "
    "EXISTS (SELECT 1 FROM schedule e WHERE e.subreddit = n.subreddit AND j >= event_utc AND j < event_utc + 3 * 86400) "
    "AS from_event, EXISTS (SELECT 1 FROM cb WHERE cb.subreddit_id = n.subreddit_id AND cb.subreddit = n.subreddit "
    "AND cb.author = n.author AND t > j + 3 * 86400 AND t <= j + 14 * 86400) AS returned "
    "FROM joined n WHERE j + 14 * 86400 <= (SELECT max(t) FROM cb))",
)
EVENT_DAY_RESPONSE_SQL = with_typed(
    "SELECT a.subreddit_id, a.subreddit, a.o AS day_offset, count(*) AS n_events, avg(a.n) AS mean_comments, "
    "CASE WHEN m.mn = 0 THEN NULL ELSE avg(a.n) / m.mn END AS lift FROM around a "
    "JOIN (SELECT subreddit_id, subreddit, avg(n) AS mn FROM daily GROUP BY 1, 2) m "
    "USING (subreddit_id, subreddit) GROUP BY a.subreddit_id, a.subreddit, a.o, m.mn",
    *_EVENT_DAILY_CTES,
)
EVENT_AUTHOR_TURNOUT_SQL = with_typed(
    "SELECT a.subreddit_id, a.subreddit, a.o AS day_offset, count(*) AS n_events, avg(a.n) AS mean_authors, "
    "CASE WHEN m.mn = 0 THEN NULL ELSE avg(a.n) / m.mn END AS lift FROM around a "
    "JOIN (SELECT subreddit_id, subreddit, avg(n) AS mn FROM daily GROUP BY 1, 2) m "
    "USING (subreddit_id, subreddit) GROUP BY a.subreddit_id, a.subreddit, a.o, m.mn",
    "span AS (SELECT min(d) AS lo, max(d) AS hi FROM cb)",
    "ks AS (SELECT DISTINCT subreddit_id, subreddit FROM cb WHERE subreddit IN (SELECT subreddit FROM schedule))",
    "daily AS (SELECT g.subreddit_id, g.subreddit, g.d, CAST(coalesce(x.n, 0) AS BIGINT) AS n FROM "
    "(SELECT ks.*, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM ks, span) g "
    "LEFT JOIN (SELECT subreddit_id, subreddit, d, count(DISTINCT author) AS n FROM cb GROUP BY 1, 2, 3) x "
    "USING (subreddit_id, subreddit, d))",
    "ev AS (SELECT DISTINCT subreddit, event_utc, "
    "DATE '1970-01-01' + CAST(floor(event_utc / 86400) AS INTEGER) AS ed FROM schedule)",
    "offs AS (SELECT CAST(range AS INTEGER) AS o FROM range(-3, 4))",
    "around AS (SELECT daily.*, ev.event_utc, offs.o FROM daily JOIN ev ON daily.subreddit = ev.subreddit "
    "JOIN offs ON daily.d = ev.ed + offs.o)",
)
EVENT_PEAK_OFFSET_SQL = with_typed(
    "SELECT subreddit_id, subreddit, event_utc, CAST(arg_min(o, (-n, o)) AS INTEGER) AS peak_offset, "
    "max(n) AS peak_n, CAST(count(*) AS INTEGER) AS n_days FROM around GROUP BY 1, 2, 3",
    *_EVENT_DAILY_CTES,
)
EVENT_HOUR_RESPONSE_SQL = with_typed(
    "SELECT a.subreddit_id, a.subreddit, a.o AS hour_offset, count(*) AS n_events, avg(a.n) AS mean_comments, "
    "CASE WHEN avg(b.b) = 0 THEN NULL ELSE avg(a.n) / avg(b.b) END AS lift "
    "FROM around a JOIN bh b ON a.subreddit_id = b.subreddit_id AND a.subreddit = b.subreddit "
    "AND b.hod = CAST(((a.hn % 24) + 24) % 24 AS INTEGER) GROUP BY 1, 2, 3",
    "span AS (SELECT CAST(floor(min(t) / 3600) AS BIGINT) AS lo, CAST(floor(max(t) / 3600) AS BIGINT) AS hi FROM cb)",
    "ks AS (SELECT DISTINCT subreddit_id, subreddit FROM cb WHERE subreddit IN (SELECT subreddit FROM schedule))",
    "hourly AS (SELECT g.subreddit_id, g.subreddit, g.hn, CAST(coalesce(x.n, 0) AS BIGINT) AS n FROM "
    "(SELECT ks.*, unnest(generate_series(lo, hi)) AS hn FROM ks, span) g "
    "LEFT JOIN (SELECT subreddit_id, subreddit, CAST(floor(t / 3600) AS BIGINT) AS hn, count(*) AS n "
    "FROM cb GROUP BY 1, 2, 3) x USING (subreddit_id, subreddit, hn))",
    "bh AS (SELECT subreddit_id, subreddit, CAST(((hn % 24) + 24) % 24 AS INTEGER) AS hod, avg(n) AS b "
    "FROM hourly GROUP BY 1, 2, 3)",
    "ev AS (SELECT DISTINCT subreddit, CAST(floor(event_utc / 3600) AS BIGINT) AS eh FROM schedule)",
    "around AS (SELECT h.*, CAST(o.range AS INTEGER) AS o FROM hourly h JOIN ev ON h.subreddit = ev.subreddit "
    "JOIN range(-6, 7) o ON h.hn = ev.eh + o.range)",
)
EVENT_EFFECT_REGRESSION_SQL = with_typed(
    "SELECT subreddit_id, subreddit, sxy / sxx AS effect, my1 - (sxy / sxx) * mx1 AS intercept, "
    "n_dates, n_event_days FROM ("
    "SELECT subreddit_id, subreddit, sum((x - mx) * (y - my)) AS sxy, sum((x - mx) * (x - mx)) AS sxx, "
    "count(DISTINCT wd) AS nwd, count(*) AS n_dates, CAST(sum(x) AS BIGINT) AS n_event_days, "
    "max(CASE WHEN wd = 1 THEN my END) AS my1, max(CASE WHEN wd = 1 THEN mx END) AS mx1 FROM ("
    "SELECT *, avg(y) OVER w AS my, avg(x) OVER w AS mx FROM ("
    "SELECT daily.subreddit_id, daily.subreddit, CAST(daily.n AS DOUBLE) AS y, "
    "CASE WHEN a.d IS NULL THEN 0.0 ELSE 1.0 END AS x, isodow(daily.d) AS wd FROM daily "
    "LEFT JOIN (SELECT DISTINCT subreddit, ed + 1 AS d FROM ev) a "
    "ON a.subreddit = daily.subreddit AND a.d = daily.d) "
    "WINDOW w AS (PARTITION BY subreddit_id, subreddit, wd)) GROUP BY 1, 2) "
    "WHERE nwd = 7 AND sxx > 1e-9",
    *_EVENT_DAILY_CTES[:4],
)
