"""Shards hold every record once, in a seeded order, and grow by moving records only into the
new shard."""

from pyspark.sql import functions as F

from threadscope.llm.sharding import read_shards, shard_of, write_shards

SCHEMA = "doc_id long, text string, shard string, record int"


def test_every_record_once_without_gaps(spark, scratch_dir):
    rows = [(i, None if i % 7 == 0 else "x" * (i % 50), "s", i) for i in range(400)]
    rows += [(None, "lost", None, None), (3, "again", "s", 1), (3, "again", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for name in ("a", "b"):
        write_shards(docs, f"{scratch_dir}/{name}", shards=4, bucket_bytes=700, seed=5)
    got = read_shards(spark, f"{scratch_dir}/a").select("shard", "slot", "record.*").collect()
    assert sorted(map(str, (tuple(r)[2:] for r in got))) == sorted(map(str, rows))
    for shard in range(4):
        slots = sorted(r.slot for r in got if r[0] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 50
        order = [r.doc_id for r in sorted((r for r in got if r[0] == shard), key=lambda r: r.slot)]
        assert order != sorted(order, key=lambda x: x or -1)
    again = read_shards(spark, f"{scratch_dir}/b").select("shard", "slot", "record.*").collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_one_more_shard_takes_records_only_into_itself(spark):
    ids = spark.range(2000)
    moved = ids.select(shard_of(F.col("id"), 8).alias("a"), shard_of(F.col("id"), 9).alias("b"))
    rows = moved.collect()
    assert all(r.b in (r.a, 8) for r in rows)
    assert 120 < sum(r.b == 8 for r in rows) < 330


def test_empty_table(spark, scratch_dir):
    write_shards(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert read_shards(spark, f"{scratch_dir}/none").count() == 0
