"""Blob store and multipart upload jobs over the service's tables."""

from pyspark.sql import functions as F

from synclog.operators import chunks as C
from synclog.operators import multipart as M
from synclog.plans.publish import published
from synclog.sources import objects as O
from synclog.sources.tables import read_table

# Part-size floor for replaying the stored uploads.  Their ordinary parts are 300 bytes
# and up; the default 5 MiB floor of a production store would refuse every upload.
REPLAY_MIN_PART_BYTES = 256
# Number of parts the split job cuts every stored object into.
SPLIT_PARTS = 3
# Chunk size for replaying the stored objects, most of which have one or two kilobytes.
REPLAY_CHUNK_BYTES = 1024


def _ev(spark, d):
    return read_table(spark, d, "upload_events")


def _parts(spark, d):
    return read_table(spark, d, "upload_parts")


def _objs(spark, d):
    return read_table(spark, d, "blob_objects")


def multipart_split(spark, d):
    return M.multipart_split(_objs(spark, d), SPLIT_PARTS)


def multipart_complete(spark, d):
    return M.multipart_complete(_ev(spark, d), _parts(spark, d), REPLAY_MIN_PART_BYTES)


def multipart_abort(spark, d, out=None):
    """Status of every abort; the part store without the aborted uploads' parts is published."""
    published(spark, {"parts": M.aborted_parts_removed(_ev(spark, d), _parts(spark, d), REPLAY_MIN_PART_BYTES)}, out)
    return M.multipart_abort(_ev(spark, d), _parts(spark, d), REPLAY_MIN_PART_BYTES)


def multipart_incomplete(spark, d):
    return M.multipart_incomplete(_ev(spark, d), _parts(spark, d), REPLAY_MIN_PART_BYTES)


def upload_session_status(spark, d):
    return M.upload_session_status(_ev(spark, d), _parts(spark, d), REPLAY_MIN_PART_BYTES)


def object_scan(spark, d):
    """Every stored object with its size."""
    return O.object_scan(_objs(spark, d))


def object_delete(spark, d, out=None):
    """Delete the objects named by the content log's delete commands and publish what is left."""
    names = read_table(spark, d, "content_commands").filter(F.col("op") == "delete").select("name")
    left = published(spark, {"objects": O.object_delete(_objs(spark, d), names)}, out)["objects"]
    return O.object_scan(left, with_data=False)


def _store_uploads(spark, d, out, chunk_bytes, more=None):
    """Publish the object store after every accepted upload: its chunks, and each object's size and hash."""
    def tables():
        done = M.last_completes(_ev(spark, d), _parts(spark, d), REPLAY_MIN_PART_BYTES)
        untouched = _objs(spark, d).join(done.select("name"), "name", "left_anti")
        pieces = M.listed_pieces(done, _parts(spark, d)).join(done.select("seq", "name"), "seq")
        uploaded = C.joined(C.cut(pieces, chunk_bytes))
        chunks = C.cut(C.whole_objects(untouched), chunk_bytes).unionByName(uploaded)
        return {"chunks": chunks, "objects": lambda stored: C.digests(stored["chunks"]), **(more(done) if more else {})}

    return published(spark, tables, out)


def large_object_store(spark, d, out=None, chunk_bytes=REPLAY_CHUNK_BYTES):
    """The object store after every accepted upload as numbered chunks, for objects of any size."""
    stored = _store_uploads(spark, d, out, chunk_bytes)
    chunks = stored["chunks"].select("name", "chunk", "data", F.octet_length("data").cast("long").alias("size"))
    return chunks.join(stored["objects"], "name")


def object_put(spark, d, out=None, chunk_bytes=C.CHUNK_BYTES):
    """Size and hash of every object after every accepted upload; the store is published in chunks."""
    objects = _store_uploads(spark, d, out, chunk_bytes)["objects"]
    return objects.select("name", F.col("object_size").alias("size"), F.col("object_sha256").alias("sha256"))


def content_upload_flow(spark, d, out=None, chunk_bytes=C.CHUNK_BYTES):
    """Assemble accepted uploads, publish the object store and the registry with them, and report each name."""
    def registry(done):
        def registered(stored):
            sizes = stored["objects"].join(done.select("name", "event_time"), "name")
            return sizes.select("name", F.col("object_size").alias("size"), F.col("event_time").alias("createtime"),
                                (F.col("name") == F.col("object_sha256")).alias("verified"))

        def contents(stored):
            new = stored["registered"].select("name", "size", "createtime")
            old = read_table(spark, d, "content_registry").join(new.select("name"), "name", "left_anti")
            return old.select(*new.columns).unionByName(new)

        return {"registered": registered, "contents": contents}

    return _store_uploads(spark, d, out, chunk_bytes, registry)["registered"]
