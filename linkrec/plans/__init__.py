"""End-to-end jobs (``jobs``) and ready-made queries over a folder of Parquet tables.

A query function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per wiki table (``en_page``, ``en_redirect``, ``en_pagelink``,
``en_categorylink``, ``uk_page``, ``wikidata_item``, ``revision``, ``link_edge``), and returns
a DataFrame. Where a result is exact, the module also holds the same query as DuckDB SQL
over views of those tables, named ``<QUERY>_SQL``, which the tests compare against.
"""
