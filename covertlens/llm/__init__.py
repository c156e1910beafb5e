"""Operations that prepare text corpora for training language models.

Each module holds one operator: a function on DataFrames, and a job of
``(spark, tables_dir)`` that applies it to a folder's whole table.
"""
