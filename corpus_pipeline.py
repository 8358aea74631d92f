"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` is what the stage before kept, and works on
all of it.  All but the last return the columns of the documents table.  Between stages the documents
are written to the shared folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.llm import line_dedup, mixing, near_join, packing, toxicity
from tradeyard.llm.storage import read, written


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7."""
    return toxicity.drop_toxic(docs, read(spark, tables_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that occur earlier, exactly or within two edits."""
    return line_dedup.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose word five-grams are similar by 0.8 or more."""
    return near_join.keep_one_of_each(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources thinned towards weights of 3, 1 and 2 in turn, at nine tenths of all words.

    Nothing is repeated here: copies would undo the deduplication before.
    """
    return mixing.thin_sources(docs, weights=(3, 1, 2), share=0.9)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table taken through all stages."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
