"""Jobs: read the service's tables from a folder, run an operator, return its result.

Each job takes ``(spark, tables_dir)``.  Where an operator needs request arguments
(a cursor, a device, a list of ids), the job takes them from the request tables that
come with the data, so every job's work grows with its tables.
"""
