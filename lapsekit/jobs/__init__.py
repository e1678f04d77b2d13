"""Runnable jobs: each takes a Spark session and a folder of input tables.

A folder holds ``beacon``, ``thing_metadata``, ``user_table_firsts``,
``user_table_sub_stats`` and ``churn_feature_rows`` as ``<name>.parquet``.
Every job returns a DataFrame; jobs whose purpose is to land data also write
it under the shared work folder (see ``lapsekit.session.work_root``).

Jobs use ``lapsekit.config.SMALL_CATALOGUE`` (top-3 daily brands, top-1 first
brand) unless given other settings: the bundled tables carry a few dozen
brands, where the full-catalogue cut-offs of 20 and 10 flag every brand.
"""
