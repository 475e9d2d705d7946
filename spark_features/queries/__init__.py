"""Named queries over a folder holding the tables ``txns``, ``txn_late`` and ``category_list``.

Each query is a function ``(spark, folder) -> DataFrame``.
"""
