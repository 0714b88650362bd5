"""Training-data operators over text corpora: personal data, tokens, duplicates, quality, chat and pages.

Nothing else in the package imports this subpackage. Each module holds one
operator with a general interface over DataFrames, and one job of
``(spark, tables_dir)`` that applies it to its whole table.
"""
