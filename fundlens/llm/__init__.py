"""Text-corpus operators for preparing training data: filtering, deduplication,
decontamination, scoring and mixing of documents and web pages.

Each module holds one operator with its own general interface, and a thin job function
``(spark, data_dir)`` that applies it to a whole input table.
"""
