"""Preparation of text corpora for model training: extraction, filtering, de-duplication and tokenisation.

Nothing outside this subpackage imports it.  Operators take DataFrames; the
functions of ``(spark, data_dir)`` apply them to whole tables.
"""
