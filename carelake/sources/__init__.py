"""Readers and writers: landed files, layered Parquet tables, the lineage log, quality reports, message streams."""
