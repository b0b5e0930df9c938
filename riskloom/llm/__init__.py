"""Operators that prepare text corpora, chats and embeddings for training language models.

Every operator takes a DataFrame and column names and returns a DataFrame. Each
module also holds the thin job ``(spark, base) -> DataFrame`` that applies its
operator to a folder of Parquet tables.
"""
