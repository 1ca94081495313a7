"""Preparing text for language-model training: quality, deduplication, mixing, tokens and scoring.

Each module holds one operator with its own general interface and, at its end,
the ready-made query over a folder of tables, a function of (spark, tables_dir).
"""
