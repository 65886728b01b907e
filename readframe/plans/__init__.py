"""Jobs over a folder of input tables.

Each public function takes ``(spark, root)``, reads the Parquet tables it
needs from ``root`` and returns one result DataFrame. Jobs that write
stores or files put them under :func:`readframe.workspace.store_root`.
"""
