"""Named jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

Modules group the jobs by input: ``activity`` (broker activity messages and
their dimensions), ``traffic`` (sensor readings), ``counters`` (word messages),
``text`` (text files) and ``places`` (place and user dimensions). Each module
also holds reference SQL, as constants named for what they compute, that states
the same results over the same tables for DuckDB.
"""
