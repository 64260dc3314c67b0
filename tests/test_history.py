"""Comment history against DuckDB, the merged current state and histories built in steps."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, normalised
from threadscope.operators import history
from threadscope.plans import jobs

FULL = "id string, retrieved_on long, subreddit_id string, subreddit string, author string, created_utc string, score string, body string, edited long"
PARTIAL = "id string, retrieved_on long, score long, author string, body string, edited long"


def _rows(frame):
    return normalised(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql_and_current_state(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.comment_history(spark, data_dir).cache()
    assert_same_rows(got, data_dir, history.COMMENT_HISTORY_SQL)
    columns = ["id", *history.STATE]
    current = got.where("valid_to is null").select(columns)
    assert _rows(current) == _rows(jobs.comments_upsert(spark, data_dir).select(columns))


def test_deliveries_in_any_order_give_the_same_history(spark, sf_tiny, scratch_dir):
    comments = spark.read.parquet(f"{sf_tiny}/comments.parquet")
    rescans = spark.read.parquet(f"{sf_tiny}/rescans.parquet")
    # The re-fetches come first, then the later records, then the earlier ones.
    middle = comments.selectExpr("percentile(retrieved_on, 0.5)").first()[0]
    for full, partial in [
        (comments.limit(0), rescans),
        (comments.where(f"retrieved_on > {middle}"), rescans.limit(0)),
        (comments.where(f"retrieved_on <= {middle}"), rescans),
    ]:
        history.merge_delivery(f"{scratch_dir}/steps", full, partial)
    assert _rows(history.read_history(spark, f"{scratch_dir}/steps")) == _rows(jobs.comment_history(spark, sf_tiny))


def test_states_that_return_nulls_and_ignored_fetches(spark, scratch_dir):
    # Made-up records of one comment.
    full = [("a", 10, "i", "s", "ann", " 5", "1", "text", None)] * 2 + [("a", 40, "i", "s", None, "5", "1", "text", None)]
    partial = [("a", 5, 9, "x", "x", 9), ("a", 10, 9, "x", "x", 9), ("a", 20, 2, None, None, None), ("a", 25, 2, None, "text", None)]
    partial += [("a", 30, 1, None, None, None), ("a", 50, 1, "[deleted]", None, 45), ("unknown", 20, 1, None, None, None)]
    history.merge_delivery(scratch_dir, spark.createDataFrame(full, FULL), spark.createDataFrame(partial, PARTIAL))
    table = history.read_history(spark, scratch_dir)
    got = sorted((r.valid_from, r.valid_to, r.author, r.score, r.edited) for r in table.collect())
    assert got == [(10, 20, "ann", 1, None), (20, 30, "ann", 2, None), (30, 40, "ann", 1, None), (40, 50, None, 1, None), (50, None, "[deleted]", 1, 45)]
    assert [r.score for r in history.as_of(table, 29).collect()] == [2] and history.as_of(table, 9).count() == 0


def test_an_earlier_record_moves_the_start_of_a_state(spark, scratch_dir):
    nothing = spark.createDataFrame([], PARTIAL)
    for moment in (30, 20):
        row = ("a", moment, "i", "s", "ann", "5", "1", "text", None)
        history.merge_delivery(scratch_dir, spark.createDataFrame([row], FULL), nothing)
    assert [(r.valid_from, r.valid_to) for r in history.read_history(spark, scratch_dir).collect()] == [(20, None)]


def test_a_history_of_one_delivery_is_read_without_grouping(spark, scratch_dir):
    nothing = spark.createDataFrame([], PARTIAL)
    plans = []
    for moment in (20, 30):
        row = ("a", moment, "i", "s", "ann", "5", str(moment), "text", None)
        history.merge_delivery(scratch_dir, spark.createDataFrame([row], FULL), nothing)
        plans.append(history.read_history(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString())
    assert "Exchange" not in plans[0] and "Exchange" in plans[1]
