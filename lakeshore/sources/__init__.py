"""Reading landing files, defining tables, and writing them.

* ``landing``: Avro and Parquet readers (batch), audit columns, exports.
* ``tables``: catalog tables over Parquet folders, schema enforcement, column
  changes, appends and exact partition replacement.
* ``layout``: file statistics, compaction and multi-column clustering.
"""
