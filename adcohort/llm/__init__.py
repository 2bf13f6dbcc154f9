"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface, and a thin
job ``(spark, folder) -> DataFrame`` that applies it to a whole input table.
"""
