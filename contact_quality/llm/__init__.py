"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions, and a
query ``(spark, tables_dir)`` that applies it to a whole table.
"""
