"""Preparing text corpora for language-model training: filters, matching, mixing and packing.

Each module holds one operator over a table of documents and the function of
``(spark, folder)`` that applies it to a folder of Parquet tables.
"""
