"""Corpus preparation for language-model training: filtering, de-duplication,
decontamination, token counting, scoring, search, packing and binary output.

Every operator takes DataFrames and returns DataFrames; the ``*_query`` style
functions that take ``(spark, folder)`` apply an operator to a dataset folder.
Nothing outside this subpackage imports it.
"""
