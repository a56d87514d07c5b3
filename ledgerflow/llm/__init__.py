"""Operators that prepare text corpora for language-model training.

Each module holds one operator, with a general interface over DataFrames and a
job of the form ``(spark, root)`` that applies it to a whole table under
``root``. Nothing outside this package imports it.
"""
