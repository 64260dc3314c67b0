"""Erased texts and names against DuckDB and made-up records."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from threadscope.operators import erasure
from threadscope.plans import jobs


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.erase_withdrawn_content(spark, data_dir), data_dir, erasure.ERASE_WITHDRAWN_CONTENT_SQL)


def test_names_and_texts_go_from_every_record(spark):
    # Made-up records: ann closed the account, the text of "2" was deleted and later removed.
    schema = "id string, author string, body string, score long"
    comments = [("1", "ann", "hello", 1), ("3", "ann", "ann here", 1), ("2", "bob", "secret", 1), ("2", "bob", "secret", 1)]
    comments += [("4", None, "x", 1), ("5", None, "[deleted] said", 1), ("6", "Ann", "quoting: secret", 1), (None, "cy", "y", 1)]
    rescans = [("1", "[deleted]", None, 1), ("2", None, "[deleted]", 1), ("2", None, "[removed]", 1)]
    rescans += [("4", "[deleted]", None, 1), ("unknown", "[deleted]", "[removed]", 1)]
    got = erasure.erase_withdrawn_content(spark.createDataFrame(comments, schema), spark.createDataFrame(rescans, schema))
    expected = [("1", "[deleted]", "hello", 1), ("3", "[deleted]", "ann here", 1), ("2", "bob", "[removed]", 1), ("2", "bob", "[removed]", 1)]
    expected += [("4", "[deleted]", "x", 1), ("5", None, "[deleted] said", 1), ("6", "Ann", "quoting: secret", 1), (None, "cy", "y", 1)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
