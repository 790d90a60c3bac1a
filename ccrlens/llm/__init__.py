"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames. The functions that take
``(spark, folder)`` apply one to the whole tables of a folder.
"""
