import random

from pyspark.sql import functions as F
from rows import odd_texts

from emporium.llm.sharding import assign_shards, longest_first


def test_longest_first_goes_to_the_least_loaded():
    assert longest_first({"a": 7, "b": 5, "c": 4, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_shards_keep_groups_together_and_have_near_equal_sizes(spark):
    rng = random.Random(1)
    rows = [(i, f"text {rng.randrange(3000)}", rng.randint(1, 50), "old") for i in range(6000)]
    rows += [(i, "copy", 40, None) for i in range(6000, 6400)]
    rows += [(10_000 + i, t, None, None) for i, t in enumerate(odd_texts())] + [(1, "text 1", 5, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, shard string")
    got = assign_shards(docs, 8, F.col("text"), F.col("size"), F.col("doc_id")).collect()
    assert len(got) == len(rows)
    by_text, load, slots = {}, [0] * 8, {}
    for r in got:
        assert by_text.setdefault(r.text, r.shard) == r.shard
        load[r.shard] += r["size"] or 0
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load) - min(load) < 0.02 * sum(load) / 8
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(docs, 8, F.col("text"), F.lit(1), F.col("doc_id")).columns == ["doc_id", "text", "shard", "slot"]
    assert assign_shards(docs, 8, F.col("text"), F.lit(1), F.col("doc_id")).count() == 0
