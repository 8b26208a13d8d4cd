import random

import corpus_pipeline
from rows import odd_texts, words


def write(spark, folder, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join(words(rng, 60)) for _ in range(300)]
    leak = " ".join(words(rng, 20))
    docs = [(i, t, "aa", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    docs += [(1000 + i, texts[0], "aa", "s0", 1) for i in range(50)]
    docs += [(2000 + i, f"{words(rng, 30)} {leak} {words(rng, 5)}", "aa", "s1", 1) for i in range(20)]
    docs += [(3000 + i, t, None, None, None) for i, t in enumerate(odd_texts())]
    write(spark, tmp_path, docs, [(1, leak)])
    seen = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = seen.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, seen, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        seen = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r.doc_id for r in seen.select("doc_id").collect()})
        if name != "sharding":
            assert seen.columns == columns
    every = {d[0] for d in docs}
    assert every - kept[0] == {3000, 3001, 3002, 3008}
    assert kept[0] - kept[1] == {1000 + i for i in range(50)} | {3004}
    assert kept[1] - kept[2] == {2000 + i for i in range(20)}
    assert kept[3] <= kept[2] and kept[4] == kept[3]
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.count() == seen.count() and {"shard", "slot"} <= set(final.columns)


def test_rows_without_labels_repeated_rows_and_shared_ids(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join(words(rng, 40)) for _ in range(60)]
    docs = [(i, t, None, "s", 1) for i, t in enumerate(texts)] + [(1, texts[1], None, "s", 1)] * 3
    docs += [(70, texts[2], None, "s", 1), (70, " ".join(words(rng, 40)), None, "s", 1), (None, " ".join(words(rng, 40)), None, None, 1), (71, "12 34", None, "s", 1)]
    write(spark, tmp_path, docs, [(1, "a b")])
    seen = spark.read.parquet(f"{tmp_path}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, seen, str(tmp_path))
    assert sorted(known.select("text").collect()) == sorted((d[1],) for d in docs if d[0] != 71)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, known, str(tmp_path)).collect()]
    assert sorted(kept, key=repr) == sorted({d[:2] for d in docs if d[0] != 71 and d[:2] != (70, texts[2])}, key=repr)


def test_empty_documents(spark, tmp_path):
    write(spark, tmp_path, [], [(1, "a b")])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
