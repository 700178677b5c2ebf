"""carelake: layered (bronze, silver, gold) analytics for hospital admissions on Apache Spark.

The library is a set of lazy DataFrame transforms (``operators``, ``functions``), readers and
writers (``sources``), Structured Streaming jobs (``streaming``), MLlib models (``models``) and
named end-to-end jobs over a folder of tables (``plans``).
"""

__version__ = "0.1.0"
