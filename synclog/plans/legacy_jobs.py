"""Jobs over tables in the retired layouts: the directory tree, its side table, and whole-row replaces."""

from pyspark.sql import functions as F

from synclog.functions.checks import is_uuid
from synclog.operators import legacy as L
from synclog.sources.tables import read_table


def _first_account(spark, d):
    """The account with the smallest id, whose files the filter jobs list."""
    row = read_table(spark, d, "tree_files").agg(F.min("accountuid")).first()
    return row[0]


def _tree_commands(spark, d, op):
    """Commands of one kind, with ids in the stored lower case."""
    ids = {c: F.lower(c) for c in ("fileuid", "parentuid", "accountuid")}
    return read_table(spark, d, "tree_commands").filter(F.col("op") == op).withColumns(ids)


def file_attrs_filter(spark, d):
    """Attributes of the first account's files in its first directory."""
    tree, account = read_table(spark, d, "tree_files"), _first_account(spark, d)
    parent = tree.filter(F.col("accountuid") == account).agg(F.min("parentuid")).first()[0]
    return L.file_attrs_filter(tree, account=account, parent=parent)


def file_tags_filter(spark, d):
    """Tags of every file of the first account."""
    return L.file_tags_filter(read_table(spark, d, "tree_files"), account=_first_account(spark, d))


def sibling_insert_unique(spark, d):
    """Files that the insert commands add to the tree."""
    rows = _tree_commands(spark, d, "insert").select(
        "seq", "filename", "parentuid", "accountuid", "isdirectory", "issymboliclink")
    return L.sibling_insert_unique(read_table(spark, d, "tree_files"), rows)


def metadata_update(spark, d):
    """Tree rows whose attributes or tags the metadata commands overwrite."""
    _, rows = L.metadata_update(read_table(spark, d, "tree_files"), _tree_commands(spark, d, "metadata"))
    return rows.select("fileuid", "userdefinedattr", "tags")


def metadata_upsert(spark, d):
    """The side table after the metadata commands."""
    return L.metadata_upsert(read_table(spark, d, "file_metadata"), _tree_commands(spark, d, "metadata"))


def file_replace_guarded(spark, d):
    """Status and new row of every replace request; those without a proper file id are refused with 422."""
    files = read_table(spark, d, "file_catalog").withColumnRenamed("checksum", "filehash")
    requests = read_table(spark, d, "replace_requests").withColumnRenamed("checksum", "filehash").withColumns(
        {c: F.lower(c) for c in ("fileuid", "accountuid")})
    refused = requests.filter(~is_uuid("fileuid")).select("seq", "fileuid", F.lit(422).alias("status"))
    return L.file_replace_guarded(files, requests.filter(is_uuid("fileuid"))).unionByName(refused, allowMissingColumns=True)
