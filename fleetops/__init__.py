"""fleetops: disk capacity forecasting and operations analytics on Spark.

Subpackages:

- ``sources``: declared table schemas, file/JDBC/document/topic readers and writers.
- ``functions``: column expressions (time, numbers, text, JSON, signing, vectors).
- ``operators``: reusable DataFrame operators (history rules, trend fits, sketches, models).
- ``plans``: the jobs, each a function of (spark, folder of tables).
- ``streaming``: Structured Streaming jobs and their exactly-once sinks.
- ``jobs`` and ``python -m fleetops``: the runnable jobs by name, and the command line.
"""
