"""The seven reports restated after re-fetches.

Published reports count every record of the archive, repeats included, with the score each had when
it was first fetched. Here they are computed again over the current-state table, where every
comment counts once in its latest state, written to text folders of their own, and set beside the
published values row by row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.operators import activity, overlap
from threadscope.operators.activity import K
from threadscope.operators.sql_common import with_typed
from threadscope.operators.versions import COMMENTS_UPSERT_SQL
from threadscope.plans.batch_job import report_lines
from threadscope.session import materialise
from threadscope.sources.tables import validated_comments
from threadscope.sources.text_reports import write_lines

#: What the reports need to know of a comment.
REPORTED = ("subreddit_id", "subreddit", "author", "created_utc", "score")
_KEYS = ("report", "bucket", "subreddit_id", "subreddit", "subreddit_b")


def _keyed(frame: DataFrame, report: str, *values: str, **keys: str) -> DataFrame:
    """A report's rows with every key column; those it lacks are -1 or empty."""
    none: dict[str, Column] = {name: F.lit("") for name in _KEYS[2:]} | {"bucket": F.lit(-1)}
    held = none | {name: F.col(column) for name, column in keys.items()}
    return frame.select(F.lit(report).alias("report"), *(held[name].alias(name) for name in _KEYS[1:]), *values)


def cell_reports(cube: DataFrame, day_threshold: int, hour_threshold: int) -> DataFrame:
    """All rows of the six reports on activity in one frame: report, bucket (day or hour), subreddit_id,
    subreddit, subreddit_b and value. Communities keep their ids, as equal names may have several."""
    community = {"subreddit_id": "subreddit_id", "subreddit": "subreddit"}
    count = F.sum("n_comments").alias("value")
    days = cube.groupBy(*K, "day").agg(count).where(F.col("value") > day_threshold)
    hours = cube.groupBy(*K, "hour").agg(count).where(F.col("value") > hour_threshold)
    value = lambda frame, column: frame.withColumnRenamed(column, "value")
    parts = [
        _keyed(cube.groupBy(*K).agg(count), "comments_by_subreddit", "value", **community),
        _keyed(days, "busy_subreddit_days", "value", bucket="day", **community),
        _keyed(hours, "busy_subreddit_hours", "value", bucket="hour", **community),
        _keyed(value(activity.karma_by_hour(cube), "karma"), "karma_by_hour", "value", bucket="hour"),
        _keyed(
            value(activity.busy_total_by_day(cube, day_threshold), "n_comments"), "busy_total_by_day", "value", bucket="day"
        ),
        _keyed(value(activity.total_by_hour(cube), "n_comments"), "total_by_hour", "value", bucket="hour"),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every


def restated_reports(
    comments: DataFrame,
    state: DataFrame,
    outputs: Mapping[str, str],
    day_threshold: int = activity.DAY_THRESHOLD,
    hour_threshold: int = activity.HOUR_THRESHOLD,
    score_threshold: int = overlap.SCORE_THRESHOLD,
) -> DataFrame:
    """Write the reports over `state` (one row per comment) to the new folder that `outputs` names
    for each, and return every report row of either version with both values: `published` over all
    records of `comments` and `restated`, null where a version lacks the row.

    Only new folders are written, so reports published earlier stay as they are."""
    cubes, members = {}, []
    for version, rows in (("published", comments), ("restated", state)):
        typed = validated_comments(rows)
        cubes[version] = materialise(activity.day_hour_cube(typed), f"{version}-cube")
        members.append(overlap.memberships(typed, score_threshold).withColumn("version", F.lit(version)))
    # Both versions share one numbering of communities, so that their pairs can be matched by number.
    pairs, names = overlap.numbered_pair_counts(
        members[0].unionByName(members[1]), "author", "subreddit", by="version"
    )
    pairs = materialise(pairs, "pairs-of-both-versions")
    restated_pairs = overlap.named_pairs(pairs.where("version = 'restated'"), names, "subreddit")
    for report, lines in report_lines(cubes["restated"], restated_pairs, day_threshold, hour_threshold).items():
        write_lines(lines, outputs[report])

    def both(frame: DataFrame, value: str, *keys: str) -> DataFrame:
        of = lambda version: F.max(F.when(F.col("version") == version, F.col(value))).alias(version)
        return frame.groupBy(*keys).agg(of("published"), of("restated"))

    cells = [
        cell_reports(cube, day_threshold, hour_threshold).withColumn("version", F.lit(version))
        for version, cube in cubes.items()
    ]
    shared = overlap.named_pairs(both(pairs, "n", "_a", "_b"), names, "subreddit")
    return both(cells[0].unionByName(cells[1]), "value", *_KEYS).unionByName(
        _keyed(shared, "subreddit_overlap", "published", "restated", subreddit="subreddit_a", subreddit_b="subreddit_b")
    )


def _reports_sql(source: str) -> str:
    community, none = "subreddit_id, subreddit, ''", "'', '', ''"
    high = f"(SELECT DISTINCT author, subreddit FROM {source} WHERE author IS NOT NULL AND s > 100)"
    cells = lambda bucket: f"(SELECT subreddit_id, subreddit, {bucket}, count(*) AS n FROM {source} GROUP BY 1, 2, 3)"
    return f"""
SELECT 'comments_by_subreddit' AS report, -1 AS bucket, subreddit_id, subreddit, '' AS subreddit_b, count(*) AS v
FROM {source} GROUP BY subreddit_id, subreddit
UNION ALL SELECT 'busy_subreddit_days', dom, {community}, n FROM {cells("dom")} WHERE n > 1000
UNION ALL SELECT 'busy_subreddit_hours', hod, {community}, n FROM {cells("hod")} WHERE n > 1250
UNION ALL SELECT 'karma_by_hour', hod, {none}, CAST(sum(s) AS BIGINT) FROM {source} GROUP BY hod
UNION ALL SELECT 'busy_total_by_day', dom, {none}, CAST(sum(n) AS BIGINT) FROM {cells("dom")} WHERE n >= 1000 GROUP BY dom
UNION ALL SELECT 'total_by_hour', hod, {none}, count(*) FROM {source} GROUP BY hod
UNION ALL SELECT 'subreddit_overlap', -1, '', a.subreddit, b.subreddit, count(*)
FROM {high} a JOIN {high} b ON a.author = b.author AND a.subreddit > b.subreddit GROUP BY a.subreddit, b.subreddit"""


RESTATED_REPORTS_SQL = with_typed(
    """
SELECT report, bucket, subreddit_id, subreddit, subreddit_b, p.v AS published, r.v AS restated
FROM published p FULL JOIN restated r USING (report, bucket, subreddit_id, subreddit, subreddit_b)
""",
    f"state AS ({COMMENTS_UPSERT_SQL})",
    "latest AS (SELECT *, score AS s, CAST(dayofmonth(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) "
    "AS INTEGER) AS dom, CAST((((created_utc % 86400) + 86400) % 86400) // 3600 AS INTEGER) AS hod FROM state)",
    f"published AS ({_reports_sql('cb')})",
    f"restated AS ({_reports_sql('latest')})",
)
