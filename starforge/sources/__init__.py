"""Readers of the raw inputs.

* ``tables`` -- the raw Parquet tables and the declared arrival record schema.
* ``codebook`` -- code-label pairs from SAS format codebooks.
* ``html_tables`` and ``code_lists`` -- tables of stored web pages.
* ``staging`` -- landed record files as a typed staging table.
* ``files`` -- delimited-text extracts.
"""
