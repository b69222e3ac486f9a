"""Commit markers for per-batch outputs of streaming jobs.

Each attempt at a micro-batch writes into its own fresh folder
``<root>/batch=<id>/attempt=<uuid>/`` and then commits by creating the marker
``<root>/batch=<id>/_COMMITTED``, which names the attempt.  A marker is never overwritten, so of
two attempts at one batch only the first to finish counts.  A replayed batch that finds a marker is
skipped, and readers look only at committed attempts.  Paths go through the Hadoop file system,
so any shared store works.
"""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that only one writer can create; False if it exists."""
    fs, p, jvm = _fs(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Py4JJavaError as failure:
        if fs.exists(p):
            return False
        raise failure
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker, or None without one.  A writer that stopped inside the marker leaves it empty, which is an error."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    if not text:
        raise RuntimeError(f"{path} names no attempt: its writer stopped; delete it to repeat the step")
    return text


def committed_attempt(spark: SparkSession, root: str, batch_id: int):
    """Folder of the committed attempt of ``batch_id``, or None."""
    attempt = read_marker(spark, f"{root}/batch={batch_id}/{MARKER}")
    return attempt and f"{root}/batch={batch_id}/attempt={attempt}"


def new_attempt(root: str, batch_id: int):
    """(attempt folder, attempt id) for a fresh attempt of ``batch_id``."""
    a = uuid.uuid4().hex
    return f"{root}/batch={batch_id}/attempt={a}", a


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str) -> bool:
    """Make ``attempt`` the one that counts; False if another one was first."""
    return create_marker(spark, f"{root}/batch={batch_id}/{MARKER}", attempt)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``."""
    fs, p, _ = _fs(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def committed_batches(spark: SparkSession, root: str):
    """Sorted (batch id, attempt folder) of every committed batch under ``root``."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch="):
            b = int(name.split("=", 1)[1])
            folder = committed_attempt(spark, root, b)
            if folder:
                out.append((b, folder))
    return sorted(out)
