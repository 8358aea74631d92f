"""The corpus pipeline over documents made up for the test: copies go, every other document is packed whole."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, tmp_path):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(3, 9)))
    texts = [" ".join(word() for _ in range(60)) for _ in range(12)]
    changed = texts[3].split()
    changed[30] = "replaced"
    rows = [(k, text) for k, text in enumerate([*texts, texts[5], " ".join(changed), None, ""])]
    docs = spark.createDataFrame([(k, text, "site", "en") for k, text in rows], "doc_id long, text string, source string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    left = {row.doc_id for row in kept.collect()}
    assert set(range(12)) - {3} <= left and 12 not in left and len(left & {3, 13}) == 1

    pieces = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("tokens"), F.max("doc_tokens").alias("all")).collect()
    assert pieces and {row.doc_id for row in pieces} <= left and all(row.tokens == row["all"] for row in pieces)
