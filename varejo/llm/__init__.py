"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``): language prediction, source mixing, licence scans, quality
scores, near and exact duplicates, token counts, repeated lines and passages, and
benchmark decontamination.  Operators take DataFrames; functions taking
``(spark, tables_dir)`` apply them to the tables of a folder.
"""
