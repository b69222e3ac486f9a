"""SQL functions for users of ``spark.sql``.

``attr_hash(text)`` is the attribute hash the catalog stores: the upper-case hex SHA-256
of the text's UTF-8 bytes.  It is a SQL function body, so it stays inside code generation.
"""

from pyspark.sql import SparkSession


def register_sql_functions(spark: SparkSession) -> None:
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION attr_hash(t STRING) RETURNS STRING RETURN upper(sha2(t, 256))"
    )
