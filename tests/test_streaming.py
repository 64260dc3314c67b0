"""Streaming jobs on small made-up drops of files, stopped and restarted between drops."""

from __future__ import annotations

import datetime as dt
import json
import os
from threadscope.streaming import (
    busy_alerts,
    dump_ingest,
)

BASE = 1425168000  # 2015-03-01 00:00:00 UTC


def _row(i, created, sub="a", author="u", score="1", retrieved=None, body="x"):
    return (
        f"c{i}", f"t5_{sub}", sub, author, str(created), score, body, "t3_x", "t3_x",
        retrieved if retrieved is not None else created + 100, None, 0, None, 0, None,
    )


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dump_ingest_processes_each_file_once(spark, scratch_dir):
    watch, out, ckpt = (f"{scratch_dir}/{n}" for n in ("watch", "out", "ckpt"))
    os.makedirs(watch)
    # Made-up dump lines: two valid records and one cut-off line.
    lines = [
        (1, '{"subreddit_id":"t5_a","subreddit":"a","created_utc":"1425168000","score":1}'),
        (2, '{"subreddit_id":"t5_a","subreddit":"a","created_utc":14251'),
        (3, '{"subreddit_id":"t5_b","subreddit":"b","created_utc":1425168001,"score":" 2 "}'),
    ]
    with open(f"{watch}/part-1.json", "w") as f:
        f.write("\n".join(json.dumps({"seq": s, "line": line}) for s, line in lines[:2]) + "\n")
    _run(dump_ingest.start(spark, watch, out, ckpt))
    with open(f"{watch}/part-2.json", "w") as f:
        f.write(json.dumps({"seq": 3, "line": lines[2][1]}) + "\n")
    os.utime(f"{watch}/part-1.json")
    _run(dump_ingest.start(spark, watch, out, ckpt))
    got = sorted((r.seq, r.score) for r in dump_ingest.read_records(spark, out).collect())
    assert got == [(1, 1), (3, 2)]
    assert [(r.seq, r.reason) for r in dump_ingest.read_quarantine(spark, out).collect()] == [
        (2, "not a JSON object")
    ]


def test_busy_cells_merge_is_exactly_once_on_replay(spark, scratch_dir):
    path = f"{scratch_dir}/cells"
    # Made-up fetch times for one cell arriving in two batches; the second is replayed.
    rows1 = spark.createDataFrame([("t5_a", "a", dt.date(2015, 3, 1), t) for t in (50, 40)], "subreddit_id string, subreddit string, date date, retrieved_on long")
    rows2 = spark.createDataFrame([("t5_a", "a", dt.date(2015, 3, 1), t) for t in (10, 60)], "subreddit_id string, subreddit string, date date, retrieved_on long")
    cells = busy_alerts.cell_table(spark, path)
    busy_alerts.merge_cells(cells, busy_alerts.reduce_batch(rows1, 3), 0, 3)
    busy_alerts.merge_cells(cells, busy_alerts.reduce_batch(rows2, 3), 1, 3)
    once = cells.rows().collect()
    busy_alerts.merge_cells(cells, busy_alerts.reduce_batch(rows2, 3), 1, 3)
    twice = cells.rows().collect()
    assert once == twice
    (cell,) = twice
    assert (cell.n_comments, cell.prev_n, list(cell.smallest), cell.last_batch) == (4, 2, [10, 40, 50], 1)


def test_batch_reduction_limits_rows_per_cell_before_the_shuffle(spark, sf_small):
    from threadscope.sources.tables import read_comments, typed_comments

    rows = typed_comments(read_comments(spark, sf_small)).select(*busy_alerts.KEYS, "retrieved_on")
    plan = busy_alerts.reduce_batch(rows, 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # Made-up cell with 100 fetch times.
    cell_rows = spark.range(100).selectExpr(
        "'t5_a' AS subreddit_id", "'a' AS subreddit", "DATE'2015-03-01' AS date", "id AS retrieved_on"
    )
    (cell,) = busy_alerts.reduce_batch(cell_rows, 5).collect()
    assert cell._n == 100 and sorted(cell._smallest) == [0, 1, 2, 3, 4]


def test_files_with_old_times_are_ingested(spark, scratch_dir):
    import os
    import time

    from threadscope.streaming import dump_ingest

    os.makedirs(f"{scratch_dir}/in")
    for seq, days in ((1, 0), (2, 30)):
        path = f"{scratch_dir}/in/{seq}.json"
        with open(path, "w") as file:
            file.write(f'{{"seq": {seq}, "line": "{{\\"subreddit_id\\":\\"t5_1\\",\\"subreddit\\":\\"s\\",\\"created_utc\\":5,\\"score\\":1}}"}}\n')
        os.utime(path, (time.time() - days * 86_400,) * 2)
        dump_ingest.start(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    assert {r.seq for r in dump_ingest.read_records(spark, f"{scratch_dir}/out").collect()} == {1, 2}
