"""JSON-lines ingestion with quarantine, bzip2 reading, TSV round trip and the batch job."""

from __future__ import annotations

import bz2
import os

import pytest

from threadscope.plans import jobs
from threadscope.sources import json_lines, tsv
from threadscope.sources.tables import read_comment_dump, read_comments


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_every_dump_line_lands_once(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    dump = read_comment_dump(spark, data_dir)
    path = f"{scratch_dir}/ingested"
    json_lines.ingest_dump(dump, path)
    valid = {r.seq for r in json_lines.read_ingested(spark, path).select("seq").collect()}
    bad = {r.seq for r in json_lines.read_quarantine(spark, path).select("seq").collect()}
    assert not valid & bad
    assert valid | bad == {r.seq for r in dump.select("seq").collect()}


def test_validity_rules(spark):
    # Made-up dump lines covering quoted and bare numbers and the invalid shapes.
    lines = [
        (1, '{"id":"a","subreddit_id":"t5_x","subreddit":"x","author":"u","created_utc":"1425168000","score":3}'),
        (2, '{"subreddit_id":"t5_x","subreddit":"x","created_utc":1425168000,"score":" -4 ","retrieved_on":7}'),
        (3, '{"subreddit_id":"t5_x","subreddit":"x","created_utc":"1e9","score":1}'),
        (4, '{"subreddit_id":"t5_x","subreddit":"x","created_utc":1425168000,"score":1.0}'),
        (5, '{"subreddit_id":"t5_x","subreddit":"x","created_utc":1425168000,"score":"12x"}'),
        (6, '{"subreddit_id":"t5_x","created_utc":1425168000,"score":1}'),
        (7, "null"),
        (8, "[]"),
        (9, "{}"),
        (10, '{"subreddit_id":"t5_x","subreddit":"x","created_utc":14251'),
        (11, ""),
        (12, '{"subreddit_id":"t5_x","subreddit":"x","created_utc":"1425168000","score":""}'),
        (13, '{"subreddit_id":"t5_x","subreddit":"x","created_utc":null,"score":2}'),
        (14, '{"subreddit_id":"t5_x","subreddit":"Caf\\u00e9","author":null,"created_utc":1,"score":2.5}'),
        (15, '{"subreddit_id":"t5_x","subreddit":"Caf\\u00e9","author":null,"created_utc":1,"score":-2,"extra":[1]}'),
        (16, '{"subreddit_id":"t5_x","subreddit":"x","created_utc":1,"score":2} trailing'),
        (17, "{'subreddit_id':'t5_x','subreddit':'x','created_utc':1,'score':2}"),
    ]
    parsed = json_lines.parse_comment_lines(spark.createDataFrame(lines, "seq long, line string"))
    got = {r.seq: (r.reason, r.created_utc, r.score, r.subreddit) for r in parsed.collect()}
    assert got[1] == (None, 1425168000, 3, "x")
    assert got[2] == (None, 1425168000, -4, "x")
    assert got[15] == (None, 1, -2, "Café")
    for seq in (3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16, 17):
        assert got[seq][0] is not None, seq


def test_bzip2_and_plain_read_alike(spark, scratch_dir):
    # Made-up JSON lines, written once plain and once bzip2-compressed.
    lines = [
        '{"id":"a","subreddit_id":"t5_x","subreddit":"x","author":"u","created_utc":"1","score":3}',
        "not json",
        '{"id":"b","subreddit_id":"t5_y","subreddit":"y","author":null,"created_utc":2,"score":"-1"}',
    ]
    plain = os.path.join(scratch_dir, "plain")
    packed = os.path.join(scratch_dir, "packed")
    os.makedirs(plain)
    os.makedirs(packed)
    with open(os.path.join(plain, "part.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with bz2.open(os.path.join(packed, "part.json.bz2"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    a = sorted(tuple(r) for r in json_lines.read_comment_json(spark, plain).collect())
    b = sorted(tuple(r) for r in json_lines.read_comment_json(spark, packed).collect())
    assert a == b and len(a) == 2


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_tsv_round_trip_is_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    back = jobs.json_to_tsv(spark, data_dir)
    original = read_comments(spark, data_dir).select(*jobs.TSV_COLUMNS)
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_tsv_tricky_values(spark, scratch_dir):
    # Made-up values: quotes, tabs, line breaks, backslashes, padding, emoji, empty and null.
    rows = [("a", None), ("", "x"), (' x\t"q"\r\nz ', "\\N"), ("\\", '""'), ("🙂 é", " ")]
    df = spark.createDataFrame(rows, "s string, t string")
    tsv.write_tsv(df, f"{scratch_dir}/t")
    back = tsv.read_tsv(spark, f"{scratch_dir}/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


# Made-up comments in JSON form: quoted and bare numbers, two months, one name with two ids.
JOB_LINES = [
    '{"subreddit_id":"t5_a","subreddit":"alpha","author":"ann","created_utc":"1333238400","score":101,"body":"x"}',
    '{"subreddit_id":"t5_a","subreddit":"alpha","author":"ann","created_utc":1333241999,"score":"150"}',
    '{"subreddit_id":"t5_a","subreddit":"alpha","author":"bob","created_utc":1333324799,"score":100}',
    '{"subreddit_id":"t5_a","subreddit":"alpha","author":"[deleted]","created_utc":1335830400,"score":200}',
    '{"subreddit_id":"t5_b","subreddit":"beta","author":"ann","created_utc":1333242000,"score":120}',
    '{"subreddit_id":"t5_b","subreddit":"beta","author":"bob","created_utc":1333324800,"score":300}',
    '{"subreddit_id":"t5_b","subreddit":"beta","author":"[deleted]","created_utc":1333328400,"score":101}',
    '{"subreddit_id":"t5_z","subreddit":"Zeta","author":"ann","created_utc":1333411200,"score":500}',
    '{"subreddit_id":"t5_a2","subreddit":"alpha","author":"cy","created_utc":1333242000,"score":-7}',
]


def _write_lines(folder: str, lines) -> str:
    os.makedirs(folder)
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_tsv_round_trip_matches_expected_sql(spark, sf_small):
    from tests.helpers import assert_same_rows

    assert_same_rows(jobs.json_to_tsv(spark, sf_small), sf_small, jobs.JSON_TO_TSV_SQL)


def test_run_job_command_writes_parquet(spark, sf_tiny, scratch_dir):
    from threadscope.plans import run_job

    assert "subreddit_overlap" in run_job.available_jobs()
    assert run_job.main(["comments_by_subreddit", sf_tiny, f"{scratch_dir}/out"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/out").count() > 0
    with pytest.raises(SystemExit):
        run_job.main(["no_such_job", sf_tiny, f"{scratch_dir}/other"])


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_ingest_matches_expected_sql(spark, request, folder):
    from tests.helpers import assert_same_rows

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.ingest_comment_dump(spark, data_dir), data_dir, json_lines.INGEST_COMMENT_DUMP_SQL)


def test_lines_must_hold_exactly_one_object(spark):
    from threadscope.sources.json_lines import parse_comment_lines

    one = '{"id":"a","subreddit_id":"t5_1","subreddit":"s","created_utc":"5","score":1}'
    lines = [one, f" {one}\t", one + one, f"{one},{one}", f"{one} junk }}", f"[{one}]"]
    parsed = parse_comment_lines(spark.createDataFrame(list(enumerate(lines)), "seq long, line string"))
    assert {r.seq for r in parsed.where("reason is null").collect()} == {0, 1}
