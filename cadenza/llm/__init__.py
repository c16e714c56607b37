"""Preparing text for language-model training: filter, de-duplicate, format and pack documents.

Every operator takes and returns DataFrames and keeps its own general
interface.  Beside it stands a job taking ``(spark, data_dir)`` that applies it
to a whole table of a data folder (``documents``, ``benchmark``, ``labels``,
``conversations``).
"""
