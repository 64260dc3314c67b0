"""Archives by an exact round trip, the loser tree against sorting."""

import base64
import hashlib
import random

from threadscope.llm.warc import LoserTree, capture_history, capture_runs, url_key, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def sha(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(rows, least):
    best = {}
    for page_id, _, html, _ in rows:
        if page_id is not None:
            best[html or ""] = max(page_id, best.get(html or "", -1))
    out = []
    for page_id, _, html, _ in rows:
        size, response = len((html or "").encode()), best.get(html or "")
        revisit = size >= least and response is not None and response != page_id
        out.append((page_id, size, sha(html), "revisit" if revisit else "response", response if revisit else None))
    return sorted(out, key=str)


def test_round_trip(spark, scratch_dir):
    # Made-up pages whose payloads contain record ends and header lines.
    html = [None, "", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "é" * 50_000, "<p>x</p>", "one", "\r\n\r\n"]
    rows = [(i, f"http://{'ABc'[i % 3]}.example.org/{i % 5}\r\nX: 1", html[i * i % 7] if i % 9 else f"own {i}", "c") for i in range(200)]
    rows += [(300, None, "<p>x</p>", None), (None, "http://x.y", "one", None), (None, "", "alone", None)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for least in (0, 5):
        path = f"{scratch_dir}/{least}"
        write_archives(pages, path, least_revisit_bytes=least, records_per_file=20)
        got = capture_history(capture_runs(spark, path), captures_per_task=15).collect()
        assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == expected(rows, least)
        order = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in got]
        assert order == sorted(order)


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for n in range(12):
        runs = [sorted((str(rng.randrange(9)), "t", rng.randrange(5)) for _ in range(rng.randrange(7))) for _ in range(n)]
        assert list(LoserTree([iter(run) for run in runs])) == sorted(sum(runs, []))


def test_empty_table_and_keys(spark, scratch_dir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert capture_history(capture_runs(spark, f"{scratch_dir}/none")).collect() == []
    assert url_key("http://B.a.org/X?q") == "org,a,b)/x?q"
