"""The pipeline drops what each stage is for and keeps the rest."""

import corpus_pipeline


def test_stages_drop_planted_cases(spark, scratch_dir):
    # Made-up documents: "vile" and "rotten" stand for insults.
    words = [f"w{i}" for i in range(997)]
    text = lambda i, n=40: " ".join(words[(i * 31 + k * k * (i % 7 + 1)) % 997] for k in range(n))
    docs = [(i, text(i), "en", "s", 1) for i in range(300)]
    docs += [(300 + i, text(400 + i) + f" vile {i} rotten w{i} vile x{i} rotten", "en", "s", 1) for i in range(60)]
    docs += [(400, text(5) + "\n", "en", "s", 1), (401, text(6, 39) + " other", "en", "s", 1)]
    docs += [(402, "so " + text(900, 12) + " it", "en", "s", 1), (403, None, None, None, None)]
    # Without an id: a toxic text, an exact and a near copy, a benchmark passage, and a text to keep.
    nameless = [text(700) + " vile 1 rotten w1 vile x1 rotten", text(7) + "\n", text(8, 39) + " other"]
    nameless += ["oh " + text(900, 12) + " no", "kept " + text(800)]
    docs += [(None, x, "en", "s", 1) for x in nameless]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i >= 300)) for i in range(0, 360) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, text(900, 12))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    left = {row.doc_id for row in rows}
    assert [row.decoded[:4] for row in rows if row.doc_id is None] == ["kept"]
    assert not left & {*range(300, 360), 400, 401, 402}
    assert {*range(300), 403} <= left


def test_repeated_ids_lose_no_text(spark, scratch_dir):
    # Made-up documents: equal rows, and different texts under one id.
    text = lambda i: " ".join(f"w{i * 7919 + k}" for k in range(30))
    docs = [(3, text(1)), (5, text(1)), (5, text(2)), (7, text(3)), (7, text(3)), (8, text(4)), (8, text(4) + " end")]
    docs += [(None, text(5)), (None, text(5)), (None, text(1)), (9, text(6))]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(9, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, "none")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert len({r.decoded for r in rows}) == 6
    assert sorted((r.doc_id for r in rows), key=str) == sorted([3, 5, 7, 8, None, 9], key=str)
