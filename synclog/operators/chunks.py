"""Objects of any size, held as numbered chunks so that no row limits them.

An object comes in pieces: rows of its key, ``start`` (the piece's first byte in the object, from
0), ``data`` and ``object_size``.  Pieces are cut at chunk borders, and what falls into one chunk is
joined again, so a task holds a few pieces and chunks but never an object.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

CHUNK_BYTES = 8 * 1024 * 1024


def whole_objects(objects: DataFrame) -> DataFrame:
    """Pieces of objects that are stored in one row each."""
    return objects.select("name", F.lit(0).cast("long").alias("start"), "data",
                          F.octet_length("data").cast("long").alias("object_size"))


def cut(pieces: DataFrame, chunk_bytes: int = CHUNK_BYTES, key: str = "name") -> DataFrame:
    """Pieces that each lie within one chunk, with its number ``chunk`` (from 1).

    Empty pieces go, but for those of an empty object, which has one empty chunk.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")
    size = F.lit(int(chunk_bytes)).cast("long")
    end = F.col("start") + F.octet_length("data")
    index = lambda byte: F.call_function("div", byte, size)
    touched = F.when(end > F.col("start"), F.sequence(index(F.col("start")), index(end - 1)))
    touched = F.when(F.col("object_size") == 0, F.array(F.lit(0).cast("long"))).otherwise(touched)
    spread = pieces.select(key, "start", "data", "object_size", end.alias("end"), F.explode(touched).alias("c"))
    low = F.greatest("start", F.col("c") * size)
    high = F.least("end", (F.col("c") + 1) * size)
    part = F.substring("data", (low - F.col("start") + 1).cast("int"), (high - low).cast("int"))
    return spread.select(key, (F.col("c") + 1).alias("chunk"), low.alias("start"), part.alias("data"), "object_size")


def joined(cut_pieces: DataFrame, key: str = "name") -> DataFrame:
    """One piece per chunk: the bytes of all pieces that lie in it, in order."""
    data = F.expr("listagg(data) WITHIN GROUP (ORDER BY start)")
    return cut_pieces.groupBy(key, "chunk", "object_size").agg(F.min("start").alias("start"), data.alias("data")).select(*cut_pieces.columns)


def _hash_in_order(key: str, schema: pa.Schema):
    def run(batches):
        current, size, state = None, 0, None
        for batch in batches:
            done = []
            for name, data in zip(batch.column(key).to_pylist(), batch.column("data")):
                if state is None or name != current:
                    if state is not None:
                        done.append((current, size, state.hexdigest().upper()))
                    current, size, state = name, 0, hashlib.sha256()
                state.update(data.as_buffer())
                size += len(data.as_buffer())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((current, size, state.hexdigest().upper()), schema.types)], schema=schema)

    return run


def digests(pieces: DataFrame, key: str = "name") -> DataFrame:
    """Size and upper-case hex SHA-256 of every object, from pieces that may be whole chunks or not.

    An object in one piece is hashed where it lies.  The pieces of any other are sorted, and one
    task carries the hash across them a batch at a time, since SHA-256 takes an object's bytes in order.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    single = F.octet_length("data") == F.col("object_size")
    one = pieces.filter(single).select(key, "object_size", F.upper(F.sha2("data", 256)).alias("object_sha256"))
    schema = StructType([pieces.schema[key]]).add("object_size", LongType()).add("object_sha256", StringType())
    ordered = pieces.filter(~single).select(key, "start", "data").repartition(key).sortWithinPartitions(key, "start")
    return one.unionByName(ordered.mapInArrow(_hash_in_order(key, to_arrow_schema(schema)), schema))
