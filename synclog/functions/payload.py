"""The JSON change delta each accepted file command records in the journal."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def change_payload(op: Column = None) -> Column:
    """Compact JSON of the row after the command, keys fixed per operation.

    Null values are left out (``to_json`` drops null fields); times are written as
    JSON numbers.  Timestamp commands record modify and access times only when the
    command supplied them.
    """
    op = F.col("op") if op is None else op
    c = F.col
    return (
        F.when(op == "create", F.to_json(F.struct("checksum", "attrhash", "changetime", "createtime")))
        .when(op == "content", F.to_json(F.struct("checksum", "changetime", "modifytime")))
        .when(op == "attributes", F.to_json(F.struct("attrhash", "changetime")))
        .when(op == "timestamps", F.to_json(F.struct(
            c("changetime").alias("changetime"),
            F.when(c("modifytime_supplied"), c("modifytime")).alias("modifytime"),
            F.when(c("accesstime_supplied"), c("accesstime")).alias("accesstime"),
        )))
        .when(op == "delete", F.lit('{"isdeleted":true}'))
    )
