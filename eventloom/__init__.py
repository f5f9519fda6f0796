"""eventloom: stream and batch analytics for activity, sensor and text logs on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``eventloom.operators``),
readers for raw inputs (``eventloom.sources``), column expressions shared by all
parsers (``eventloom.functions``), named jobs over a folder of tables
(``eventloom.plans``) and incremental, restart-safe stream jobs and sinks
(``eventloom.streaming``).
"""

__version__ = "0.1.0"
