"""Emergency department event analytics on Spark.

Ingests late, duplicate and out-of-order events from JSON Lines files and builds a patient dimension,
an event fact table and an attendance fact table, along with data quality checks and reports.
"""

__version__ = "0.1.0"
