"""Named jobs over a folder of admissions tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds ``admissions.parquet``,
``admission_messages.parquet``, ``score_requests.parquet`` and ``lineage_events.parquet``.
Jobs that write (Bronze, Silver, Gold, models, stream sinks) use fresh folders under the
session's checkpoint folder and return the written table read back.
"""
