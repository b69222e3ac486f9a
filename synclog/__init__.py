"""synclog: change-data capture and incremental sync for large file catalogs on Spark.

The library applies logs of file, account and content commands to snapshot tables,
keeps an ordered change journal, answers "what changed since my cursor?" for one
device or a whole table of sync requests, audits catalog integrity and processes
multipart blob uploads.  Every operator is a function from DataFrames to DataFrames;
only the jobs in ``synclog.plans`` and ``synclog.streaming`` read or write storage.
"""

__version__ = "0.1.0"
