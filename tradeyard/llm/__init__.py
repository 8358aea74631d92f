"""Operators that prepare text corpora and vector tables for language-model training.

Each module holds one operator as a general function over DataFrames, and the job of ``(spark,
tables_dir)`` that applies it to a whole table.  Nothing else in the library imports this subpackage.
"""
