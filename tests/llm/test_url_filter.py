"""Rules against a plain reading of them; the trees against held-out URLs."""

from threadscope.llm.url_filter import RULES, url_verdicts


def test_longest_rule_decides(spark):
    urls = {
        1: ("http://a.b.NET/x", "a.b.net", "/x", "net/", "block"),
        2: ("https://www.example.net/en/1?q=/#x", "www.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("https://notexample.com/de/1", "notexample.com", "/de/1", None, None),
        4: ("x://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        5: ("http://net", "net", "", None, None),
        6: (None, "", "", None, None),
        7: ("no scheme.net/", "", "", None, None),
        8: ("http://o.org/FR/#://a.net/", "o.org", "/FR/", None, None),
        9: ("http://o.org/fr/", "o.org", "/fr/", "org/fr/", "allow"),
        10: ("", "", "", None, None),
    }
    pages = spark.createDataFrame([(k, v[0], "clash") for k, v in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_verdicts(pages, trees=2).collect()}
    for page_id, (_, host, path, rule, verdict) in urls.items():
        row = got[page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_trees_judge_held_out_urls(spark):
    # Made-up hosts: blocked ones are long, hyphenated and full of digits.
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        host = f"win-{i * 7919}-cash-{i}" if bad else "news" + "abcdefgh"[i % 8]
        rows.append((i, f"http://{host}.example/{'p/' * (i % 4)}{i}?a={i}", int(bad)))
    labelled = spark.createDataFrame(rows[:400], "page_id long, url string, label int")
    pages = spark.createDataFrame([r[:2] for r in rows[400:]], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_verdicts(pages, RULES, labelled, trees=5).collect()}
    right = sum((got[i] == "block") == bool(bad) for i, _, bad in rows[400:])
    assert right / 200 > 0.95


def test_empty_table(spark):
    assert url_verdicts(spark.createDataFrame([], "page_id long, url string")).collect() == []
