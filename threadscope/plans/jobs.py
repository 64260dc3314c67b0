"""Jobs over an archive folder: each takes a Spark session and the folder holding the
archive's Parquet tables (`comments.parquet`, `schedule.parquet`, ...) and returns the
report as a lazy DataFrame with the job's default parameters.

These are the entry points a scheduler or notebook calls; the operators they wrap take
DataFrames and parameters and can be reused on any source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.operators import (
    activity,
    erasure,
    events,
    graph,
    history,
    modeling,
    overlap,
    people,
    quality,
    recommend,
    sketches,
    temporal,
    threads,
    versions,
    words,
)
from threadscope.plans import batch_job, restated
from threadscope.session import fresh_path, materialise
from threadscope.sources import json_lines, tables, tsv


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.typed_comments(tables.read_comments(spark, data_dir))


def _grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.activity_grain(_typed(spark, data_dir))


def comments_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per (id, name), largest first; the id groups rows but is not output."""
    return activity.comments_by_subreddit(_grain(spark, data_dir))


def busy_subreddit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community-days (day of month) with strictly more than `day_threshold` comments."""
    return activity.busy_subreddit_days(_grain(spark, data_dir))


def busy_subreddit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community-hours pooled over all days with strictly more than `hour_threshold`."""
    return activity.busy_subreddit_hours(_grain(spark, data_dir))


def karma_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed score sum per UTC hour of day, in 64 bits."""
    return activity.karma_by_hour(_grain(spark, data_dir))


def busy_total_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of month, comments in community-days with at least `day_threshold`."""
    return activity.busy_total_by_day(_grain(spark, data_dir))


def total_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """All comments per UTC hour of day (at most 24 rows, sorted in one task)."""
    return activity.total_by_hour(_grain(spark, data_dir))


def total_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """All comments per UTC day of month, with no community threshold (at most 31 rows)."""
    return activity.total_by_day(_grain(spark, data_dir))


def total_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all comments, distinct comment ids and distinct (id, name) communities."""
    return activity.total_comments(tables.read_comments(spark, data_dir))


def total_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """All comments per UTC calendar date, zero-filled between the first and last date."""
    return activity.total_by_date(_typed(spark, data_dir))


def top_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first `n` rows of `comments_by_subreddit`, with their rank."""
    return activity.top_subreddits(_grain(spark, data_dir))


def focus_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per day of month for the chosen communities."""
    return activity.focus_daily(_typed(spark, data_dir), tables.read_schedule(spark, data_dir))


def focus_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per hour of day, pooled over all days, for the chosen communities."""
    return activity.focus_hourly(_typed(spark, data_dir), tables.read_schedule(spark, data_dir))


def subreddit_day_hour_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared grain as a report: one row per community, day and hour with comments."""
    return activity.subreddit_day_hour_cube(_typed(spark, data_dir))


def karma_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, score sum, mean score and negative-score comments per community."""
    return activity.karma_by_subreddit(_typed(spark, data_dir))


def karma_by_subreddit_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, score sum and mean score per community and UTC hour of day."""
    return activity.karma_by_subreddit_hour(_grain(spark, data_dir))


def busiest_hour_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's busiest hour of day (earliest on ties) and its share of comments."""
    return activity.busiest_hour_by_subreddit(_typed(spark, data_dir))


def subreddit_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's share of all comments on each UTC calendar date."""
    return activity.subreddit_daily_share(_typed(spark, data_dir))


def daily_top_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `n` most commented communities of each UTC date, ranked without shared ranks."""
    return activity.daily_top_subreddits(_typed(spark, data_dir))


def distinct_authors_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact comments and distinct non-null authors per community."""
    return activity.distinct_authors_by_subreddit(tables.read_comments(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments by score sign and number of digits, with the range and count above 100."""
    return activity.score_histogram(_typed(spark, data_dir))


def placeholder_author_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each community's comments by the `[deleted]` placeholder or no author."""
    return activity.placeholder_author_share(tables.read_comments(spark, data_dir))


def comments_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per thousand subscribers for every catalogued community."""
    return activity.comments_per_subscriber(
        tables.read_communities(spark, data_dir), tables.read_comments(spark, data_dir)
    )


def subreddit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of names, authors with a comment above the threshold in each; largest first."""
    return overlap.subreddit_overlap(_typed(spark, data_dir))


def subreddit_overlap_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared authors for every pair of names with no score filter, exact and uncapped."""
    return overlap.subreddit_overlap_all(_typed(spark, data_dir))


def subreddit_overlap_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors shared by each pair of communities on the same UTC date."""
    return overlap.subreddit_overlap_by_day(_typed(spark, data_dir))


def top_subreddit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first `n` rows of `subreddit_overlap`, with their rank."""
    return overlap.top_subreddit_pairs(_typed(spark, data_dir))


def subreddit_overlap_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared authors, author-set sizes and Jaccard similarity per pair of names."""
    return overlap.subreddit_overlap_jaccard(_typed(spark, data_dir))


def valuable_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with counted comments in at least `min_communities` community names."""
    return overlap.valuable_authors(_typed(spark, data_dir))


def author_breadth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors per breadth (distinct names) and the community pairs each breadth generates."""
    return overlap.author_breadth_histogram(_typed(spark, data_dir))


def overlap_neighbours_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's `k` neighbours sharing the most authors above the threshold."""
    return overlap.overlap_neighbours_top_k(_typed(spark, data_dir))


def daily_activity_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per community and UTC date over the archive's whole span, 0 when silent."""
    return temporal.daily_activity_filled(_typed(spark, data_dir))


def hourly_activity_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per community and UTC calendar hour over the archive's span, 0 when silent."""
    return temporal.hourly_activity_filled(
        _typed(spark, data_dir), tables.read_schedule(spark, data_dir)
    )


def activity_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community-dates strictly busier than both the previous and the next date."""
    return temporal.activity_peaks(_typed(spark, data_dir))


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of daily comments against the date, and the daily mean."""
    return temporal.activity_trend(_typed(spark, data_dir))


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community-dates above the community's daily mean plus `k` standard deviations."""
    return temporal.activity_anomalies(_typed(spark, data_dir))


def week_over_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per Monday-to-Sunday week per community, zero-filled, with weekly growth."""
    return temporal.week_over_week_growth(_typed(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean comments per calendar date for each ISO weekday, weekends flagged."""
    return temporal.weekday_profile(_typed(spark, data_dir))


def weekly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest and quietest date of each Monday-to-Sunday week; earlier dates win ties."""
    return temporal.weekly_extremes(_typed(spark, data_dir))


def hour_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments in each run of `width` consecutive hours of day, wrapping past midnight."""
    return temporal.hour_bands(_typed(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per ISO weekday and hour of day, with the mean per occurrence of the weekday."""
    return temporal.hour_of_week_profile(_typed(spark, data_dir))


def hourly_share_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A chosen community's hourly share of its comments beside the same share for all others."""
    return temporal.hourly_share_vs_rest(
        _typed(spark, data_dir), tables.read_schedule(spark, data_dir)
    )


def event_day_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily comments at each day offset around events, against the community's mean."""
    return events.event_day_response(_typed(spark, data_dir), tables.read_schedule(spark, data_dir))


def event_hour_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly comments at each hour offset around events' start, against the same hours of
    day in general.
    """
    return events.event_hour_response(
        _typed(spark, data_dir), tables.read_schedule(spark, data_dir)
    )


def event_peak_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, the day offset of its community's busiest date within `radius`."""
    return events.event_peak_offset(_typed(spark, data_dir), tables.read_schedule(spark, data_dir))


def event_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra daily comments on the day after an event, controlling for weekday."""
    return events.event_effect_regression(
        _typed(spark, data_dir), tables.read_schedule(spark, data_dir)
    )


def event_newcomer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether people whom an event draws into a community come back, beside other newcomers."""
    return events.event_newcomer_retention(
        _typed(spark, data_dir), tables.read_schedule(spark, data_dir)
    )


def event_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which other communities gain or lose comments while a community's event is fresh."""
    return events.event_spillover(_typed(spark, data_dir), tables.read_schedule(spark, data_dir))


def reply_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who answers whom, how often, and whether it is returned."""
    return people.reply_network(tables.read_comments(spark, data_dir))


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's visits: how long they stay and how they move between communities."""
    return people.author_sessions(tables.read_comments(spark, data_dir))


def recommend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten communities for each author that they haven't written in, by what similar authors like."""
    return recommend.recommend_communities(tables.read_comments(spark, data_dir))


def thread_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root, depth, replies and descendants of every comment in its discussion."""
    return threads.thread_trees(tables.read_comments(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words used in unusually many comments of a date."""
    return words.trending_words(tables.read_comments(spark, data_dir))


def restated_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The seven reports as published and after the rescan feed, side by side; the restated ones
    are also written as text to one new folder each in `output` (by default in the shared folder)."""
    output = output or fresh_path(spark, "restated_reports")
    outputs = {report: f"{output}/{report}" for report in batch_job.REPORTS}
    comments = tables.read_comments(spark, data_dir)
    # No report looks at texts, which are most of the archive, so this state is kept without them.
    no_text = {"body": F.lit(None).cast("string")}
    rescans = tables.read_rescans(spark, data_dir).withColumns(no_text)
    state = _current_state(spark, comments.withColumns(no_text), rescans, restated.REPORTED)
    # Stored, because several reports read it.
    return restated.restated_reports(comments, materialise(state, "current-state"), outputs)


def validate_comments(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Set bad rows aside in the new folder `quarantine` (by default in the shared folder) and
    report field-level validation counts."""
    comments = tables.read_comments(spark, data_dir)
    quality.quarantine_comments(comments, quarantine or fresh_path(spark, "validated_comments"))
    return quality.validate_comments(comments)


def duplicate_comment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ids, distinct rows, exact repeats and re-fetched versions, in one row."""
    return quality.duplicate_comment_report(tables.read_comments(spark, data_dir))


def subreddit_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names used with several ids and ids used with several names."""
    return quality.subreddit_name_conflicts(tables.read_comments(spark, data_dir))


def unknown_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose community id is missing from the catalog, per (id, name)."""
    return quality.unknown_subreddits(
        _typed(spark, data_dir), tables.read_communities(spark, data_dir)
    )


def late_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments created outside the archive's month (the month with the most rows)."""
    return quality.late_comments(_typed(spark, data_dir))


def latest_comment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per id with the number of records and distinct fetches seen."""
    return versions.latest_comment_versions(tables.read_comments(spark, data_dir))


def comments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state table from the archive, merge the rescan feed, read it back."""
    return _current_state(spark, tables.read_comments(spark, data_dir), tables.read_rescans(spark, data_dir))


def _current_state(
    spark: SparkSession, comments: DataFrame, rescans: DataFrame, columns: Sequence[str] = versions.STATE_COLUMNS
) -> DataFrame:
    path = fresh_path(spark, "comment_state")
    versions.create_state_table(comments, path)
    versions.merge_rescans(spark, path, rescans)
    return versions.read_state(spark, path, columns)


def comment_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every state of each comment and the times between which it held. The archive and the rescan
    feed are merged into the history at `path` (by default a new one in the shared folder)."""
    path = path or fresh_path(spark, "comment_history")
    history.merge_delivery(path, tables.read_comments(spark, data_dir), tables.read_rescans(spark, data_dir))
    return history.read_history(spark, path)


def erase_withdrawn_content(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the archive without withdrawn texts and names to the new folder `path` (by default in
    the shared folder) and read it back. The old archive, which still holds them, is not touched:
    whoever owns it points readers to the new one and removes it."""
    path = path or fresh_path(spark, "erased_comments")
    comments = tables.read_comments(spark, data_dir)
    erasure.erase_withdrawn_content(comments, tables.read_rescans(spark, data_dir)).write.parquet(path)
    return spark.read.schema(comments.schema).parquet(path)


def partition_comments_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole archive twice into a date-partitioned table and read it back."""
    path = fresh_path(spark, "comments_by_date")
    comments = tables.read_comments(spark, data_dir)
    versions.load_partitioned_by_date(comments, path)
    versions.load_partitioned_by_date(comments, path)
    return versions.read_partitioned_by_date(spark, path)


def approx_distinct_authors_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null authors per community (exact up to 2**lg entries)."""
    return sketches.approx_distinct_authors_by_subreddit(tables.read_comments(spark, data_dir))


def approx_distinct_authors_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors and exact comments per UTC date."""
    return sketches.approx_distinct_authors_by_date(_typed(spark, data_dir))


def approx_top_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-commented communities from a frequent-items sketch with error `error * N`."""
    return sketches.approx_top_subreddits(tables.read_comments(spark, data_dir))


def score_quantiles_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th score percentiles per community (KLL, rank error well
    under 1% at k=1024; exact for communities with fewer than k comments).
    """
    return sketches.score_quantiles_by_subreddit(_typed(spark, data_dir))


def approx_subreddit_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated Jaccard similarity of author sets for pairs of community names."""
    return sketches.approx_subreddit_similarity(tables.read_comments(spark, data_dir))


def ingest_comment_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw dump into typed records and a quarantine; return the typed records."""
    path = fresh_path(spark, "ingested_dump")
    json_lines.ingest_dump(tables.read_comment_dump(spark, data_dir), path)
    return json_lines.read_ingested(spark, path)


def json_to_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export comments as TSV and return the rows read back from the folder."""
    comments = tables.read_comments(spark, data_dir).select(*TSV_COLUMNS)
    path = fresh_path(spark, "comments_tsv")
    tsv.write_tsv(comments, path)
    return tsv.read_tsv(spark, path, comments.schema)


TSV_COLUMNS = (
    "id",
    "subreddit_id",
    "subreddit",
    "author",
    "created_utc",
    "score",
    "body",
    "link_id",
    "parent_id",
    "retrieved_on",
    "edited",
    "gilded",
    "distinguished",
    "controversiality",
    "author_flair_text",
)

# The round trip must give back the comments table itself.
JSON_TO_TSV_SQL = "SELECT " + ", ".join(TSV_COLUMNS) + " FROM comments"


def overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the overlap graph with their sizes."""
    return graph.overlap_components(_typed(spark, data_dir))


def overlap_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centrality of each community in the weighted shared-author graph."""
    return graph.overlap_pagerank(_typed(spark, data_dir))


def overlap_communities_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of communities sharing many authors, with cluster sizes."""
    return graph.overlap_communities_clustering(_typed(spark, data_dir))


def daily_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each community's comments for the `horizon` dates after the data ends."""
    return modeling.daily_activity_forecast(_typed(spark, data_dir))


def hourly_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of communities' hourly activity shares, with each community's distance
    from the site-wide rhythm (half the L1 distance between the two profiles).
    """
    return modeling.hourly_profile_clusters(_typed(spark, data_dir))


def karma_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed score sum per UTC day of month (months merge), the daily companion of
    `karma_by_hour`; at most 31 rows, sorted in one task.
    """
    return activity.karma_by_day(_grain(spark, data_dir))


def busy_subreddit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community and calendar-date cells with strictly more than `day_threshold` comments."""
    return activity.busy_subreddit_dates(_typed(spark, data_dir))


def event_author_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors of each scheduled community on the days around its events, against its
    mean daily distinct authors over the archive's span.
    """
    return events.event_author_turnout(
        _typed(spark, data_dir), tables.read_schedule(spark, data_dir)
    )
