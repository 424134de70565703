"""podium: athlete results refinement on Spark.

Batch: landing CSV to bronze, silver and gold Parquet tables.
Streaming: results messages enriched with bios into running means, sent to a
topic and a table. See the README for the jobs and how to run them.
"""

__version__ = "0.1.0"
