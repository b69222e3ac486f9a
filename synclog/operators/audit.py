"""Referential audits across the catalog, journal, registries and object store."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (child table, child column, child key column, parent table, parent column)
RELATIONS = [
    ("file_catalog", "accountuid", "fileuid", "account_registry", "accountuid"),
    ("change_journal", "fileuid", "journalid", "file_catalog", "fileuid"),
    ("change_journal", "accountuid", "journalid", "account_registry", "accountuid"),
    ("account_registry", "rootfileuid", "accountuid", "file_catalog", "fileuid"),
    ("file_catalog", "checksum", "fileuid", "content_registry", "name"),
    ("content_registry", "name", "name", "blob_objects", "name"),
]


def reference_audit(tables: dict) -> DataFrame:
    """Child rows whose value has no parent row; null children pass, deleted parents count.

    Each relation anti-joins the child's distinct values (combined map-side, so a value
    shared by millions of rows, such as the empty-content checksum, is shuffled once per
    map task) with the parent's distinct values; only then are the child rows holding a
    missing value picked out with a semi join.  Spark picks broadcast or shuffled joins
    from runtime sizes.
    """
    parts = []
    for child, col, key, parent, pcol in RELATIONS:
        c = tables[child].select(F.col(key).cast("string").alias("child_key"), F.col(col).alias("value"))
        c = c.filter(F.col("value").isNotNull())
        p = tables[parent].select(F.col(pcol).alias("value")).distinct()
        missing_values = c.select("value").distinct().join(p, "value", "left_anti")
        missing = c.join(missing_values, "value", "left_semi")
        parts.append(missing.select(F.lit(f"{child}.{col}").alias("relation"), "child_key", "value"))
    return reduce(DataFrame.unionByName, parts)
