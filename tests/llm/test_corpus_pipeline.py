"""The stages together, on a small corpus with one case for each."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_its_own_cases(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n=60: " ".join("".join(rng.choice(["an", "or", "ti", "sh", "la", "mi"]) for _ in range(rng.randint(2, 5))) for _ in range(n))
    docs = {i: text() for i in range(80)}
    for i in range(0, 60, 3):
        docs[i] += " snurkface"  # an insult made up for the test
    item = text(30)
    docs[61] += "\n" + item
    docs[62] = docs[1]
    half = len(docs[2]) // 2
    docs[64] = docs[2][:half].replace(" ", " \n", 12) + docs[2][half:]
    docs[65] = None
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(docs) - set(range(0, 60, 3)) - {61, 62, 64}
    columns = spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
        result = stage(spark, empty, str(tmp_path))
        assert result.columns == columns and result.count() == 0


def test_near_copies_are_dropped_from_a_similarity_of_four_fifths(spark):
    words = [f"w{k}" for k in range(60)]
    texts = [words, [*words[:30], "new", *words[31:]], [*words[:20], "new", *words[21:40], "new", *words[41:]]]  # 51 of 61 and 46 of 66 shingles shared
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}
