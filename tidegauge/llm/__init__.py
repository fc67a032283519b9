"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Each module defines jobs, which take a SparkSession and a folder of Parquet tables, and the underlying operators,
which take DataFrames. Operators read only the specified columns, so other column names are unrestricted.
IDs are integers. Jobs read the following tables from ``<folder>/<name>.parquet``:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``toxic`` (0 or 1), for a subset of the documents
- ``embeddings``: ``vec_id``, ``embedding``, ``label``
- ``pages``: ``page_id``, ``url``, ``html``
"""
