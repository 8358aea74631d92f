"""Held-out accuracy of the text classifiers, and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from tradeyard.llm import language_id, toxicity


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).where("length(text) < 20000")


def test_languages(spark, docs):
    found = language_id.predict_languages(docs, language_id.learn_languages(docs)).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 % !", None), (7, "the " * 9, "en"), (8, "that", "en"), (9, "these", "en")], "doc_id long, text string, lang string")
    named = {row.doc_id: row.lang_pred for row in language_id.predict_languages(odd, language_id.learn_languages(odd)).collect()}
    assert named == {1: "und", 2: "und", 3: "und", 7: "en", 8: "en", 9: "en"}
    assert {row.lang_pred for row in language_id.predict_languages(odd, language_id.learn_languages(odd.limit(0))).collect()} == {"und"}


def test_toxicity(spark, docs):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    rates = {row.toxic: row.rate for row in scored.groupBy("toxic").agg(F.avg((F.col("t.score") >= 0.7).cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.8 and rates[0] < 0.02
    text = "A plain start, you stupid idiot, and a plain end."  # made up for the test
    assert [text[begin:end] for begin, end, _ in model.tokens(text)] == ["stupid", "idiot"]
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, text, None)], "doc_id long, text string, score string")
    kept = toxicity.drop_toxic(odd, labels.limit(0))
    assert kept.columns == odd.columns and kept.count() == 3
