"""Token counts of the documents in flat token files.

A flat file is a plain run of fixed-width token ids; an end-of-document id closes each document,
and there is no index.  Files are read in byte ranges, one row each, so a file of any size is
shared by many tasks.  Each range finds its separators with one vectorised comparison.  A
document that began in an earlier range is measured with a prefix scan over one row per
range: how many separators came before it, and where the last one was.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from synclog.session import materialize

BLOCK_TOKENS = 4_000_000


def _document_ends(width: int, end_id: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for path, start, total in zip(batch["path"], batch["start"], batch["total"]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    size = min(BLOCK_TOKENS, total - start)
                    tokens = np.frombuffer(file.read_at(int(size) * width, int(start) * width), f"<u{width}")
                ends = start + np.flatnonzero(tokens == end_id)
                if start + size == total and tokens[-1] != end_id:
                    ends = np.append(ends, total)  # the last document is not closed
                yield pd.DataFrame({"path": [path], "start": [start], "ends": [ends.astype(np.int64)]})

    return scan


def count_tokens(spark: SparkSession, files: str | list[str], end_id: int, width: int = 2) -> DataFrame:
    """(path, document, first_token, n_tokens): one row per document, numbered from 0 within its file.

    ``files`` are files or folders of little-endian ids of ``width`` bytes.  The separator is not
    counted; two in a row enclose an empty document.  Tokens after the last separator are a
    document of their own.  An empty file has no documents.
    """
    listed = spark.read.format("binaryFile").load(files).select("path", F.floor(F.col("length") / width).alias("total")).filter("total > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(BLOCK_TOKENS).cast("long")))
    ranges = listed.select("path", "total", starts.alias("start"))
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = ranges.repartition(parallel, "path", "start").mapInPandas(_document_ends(width, end_id), "path string, start long, ends array<long>")
    found = materialize(found)
    # The prefix scan: one small row per range.
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select("path", "start", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "start",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("opened"))
    ends = found.join(stitched, ["path", "start"]).select("path", "before", "opened", "ends", F.posexplode("ends").alias("k", "end"))
    first = F.when(F.col("k") == 0, F.col("opened")).otherwise(F.get("ends", F.col("k") - 1) + 1)
    return ends.select("path", (F.col("before") + F.col("k")).alias("document"), first.alias("first_token"), (F.col("end") - first).alias("n_tokens"))
