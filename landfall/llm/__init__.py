"""Operators that prepare text corpora for training language models.

Nothing outside this package imports it.  Each module holds one operator with
its general interface and a thin ``(spark, folder)`` query over the tables.
"""
