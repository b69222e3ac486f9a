"""Declared schemas of the catalog, journal, registries, command logs and blob stores.

Tables are always read with these schemas, never inferred, so a malformed file fails
loudly instead of silently changing column types.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Upper-case hex SHA-256 of the empty string: the checksum of empty content.
EMPTY_SHA = "E3B0C44298FC1C149AFBF4C8996FB92427AE41E4649B934CA495991B7852B855"
# Upper-case hex SHA-256 of the text "{}": the hash of the default attributes.
EMPTY_ATTR_SHA = "44136FA355B3678A1146AD16F7E8649E94FB4FC21FE77E8310C060F61CAAFF8A"
EMPTY_ATTR = "{}"


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, B, I = StringType(), LongType(), BooleanType(), IntegerType()

# The twelve public file columns, in catalog order (everything but isdeleted).
PUBLIC_FILE_COLUMNS = [
    "fileuid", "accountuid", "isdir", "islink", "filesize", "checksum", "userattr",
    "attrhash", "changetime", "modifytime", "accesstime", "createtime",
]
FILE_COLUMNS = [
    "fileuid", "accountuid", "isdir", "islink", "isdeleted", "filesize", "checksum",
    "userattr", "attrhash", "changetime", "modifytime", "accesstime", "createtime",
]
FILE_TYPES = {
    "fileuid": S, "accountuid": S, "isdir": B, "islink": B, "isdeleted": B, "filesize": L,
    "checksum": S, "userattr": S, "attrhash": S, "changetime": L, "modifytime": L,
    "accesstime": L, "createtime": L,
}
FILE = _s(*[(c, FILE_TYPES[c]) for c in FILE_COLUMNS])

JOURNAL_COLUMNS = ["journalid", "fileuid", "accountuid", "deviceuid", "changes", "changetime"]
JOURNAL = _s(("journalid", L), ("fileuid", S), ("accountuid", S), ("deviceuid", S),
             ("changes", S), ("changetime", L))

# Command fields that may carry a value, after the routing columns.
FILE_COMMAND_FIELDS = [
    "isdir", "islink", "filesize", "checksum", "userattr", "attrhash",
    "changetime", "modifytime", "accesstime", "createtime",
]
FILE_COMMANDS = _s(
    ("seq", L), ("request_time", L), ("op", S), ("fileuid", S), ("accountuid", S),
    ("deviceuid", S), ("ifmatch", S),
    *[(c, FILE_TYPES[c]) for c in FILE_COMMAND_FIELDS],
)

RAW_REQUESTS = _s(("seq", L), ("received_at", TimestampType()), ("route", S),
                  ("content_type", S), ("body", S), ("ifmatch", S))

ACCOUNT_COLUMNS = ["accountuid", "rootfileuid", "email", "displayname", "password",
                   "isdeleted", "logintime", "changetime", "createtime"]
ACCOUNT_TYPES = {"accountuid": S, "rootfileuid": S, "email": S, "displayname": S,
                 "password": S, "isdeleted": B, "logintime": L, "changetime": L,
                 "createtime": L}
ACCOUNT = _s(*[(c, ACCOUNT_TYPES[c]) for c in ACCOUNT_COLUMNS])
ACCOUNT_COMMANDS = _s(("seq", L), ("request_time", L), ("op", S),
                      *[(c, ACCOUNT_TYPES[c]) for c in ACCOUNT_COLUMNS],
                      ("supplied", ArrayType(S)))

CONTENT = _s(("name", S), ("size", L), ("createtime", L))
CONTENT_COMMANDS = _s(("seq", L), ("request_time", L), ("op", S), ("name", S), ("size", L))

SYNC_REQUESTS = _s(("request_id", L), ("mode", S), ("cursor", L), ("deviceuid", S),
                   ("accountuid", S), ("fileuids", ArrayType(S)))

MANIFEST_ENTRY = _s(("part", I), ("etag", S))
UPLOAD_EVENTS = _s(("seq", L), ("event_time", L), ("uploadid", S), ("name", S),
                   ("action", S), ("numparts", I), ("manifest", ArrayType(MANIFEST_ENTRY)))
UPLOAD_PARTS = _s(("uploadid", S), ("part", I), ("data", BinaryType()), ("etag", S))
BLOB_OBJECTS = _s(("name", S), ("data", BinaryType()))

# The retired layouts: a directory tree, its side table of metadata, and whole-row replaces.
TREE_FILES = _s(("fileuid", S), ("filename", S), ("parentuid", S), ("accountuid", S), ("isdirectory", B),
                ("issymboliclink", B), ("userdefinedattr", S), ("tags", S), ("creationdate", L), ("deleted", B))
TREE_COMMANDS = _s(("seq", L), ("request_time", L), ("op", S), ("fileuid", S), ("filename", S), ("parentuid", S),
                   ("accountuid", S), ("isdirectory", B), ("issymboliclink", B), ("userdefinedattr", S), ("tags", S),
                   ("supplied", ArrayType(S)))
FILE_METADATA = _s(("fileuid", S), ("userdefinedattr", S), ("tags", S), ("creationdate", L), ("lasttableupdatedate", L))
REPLACE_REQUESTS = _s(("seq", L), ("request_time", L), *[(c, FILE_TYPES[c]) for c in PUBLIC_FILE_COLUMNS],
                      ("prevfilehash", S), ("prevattrhash", S))

TABLES = {
    "file_catalog": FILE,
    "change_journal": JOURNAL,
    "file_commands": FILE_COMMANDS,
    "raw_requests": RAW_REQUESTS,
    "account_registry": ACCOUNT,
    "account_commands": ACCOUNT_COMMANDS,
    "content_registry": CONTENT,
    "content_commands": CONTENT_COMMANDS,
    "sync_requests": SYNC_REQUESTS,
    "upload_events": UPLOAD_EVENTS,
    "upload_parts": UPLOAD_PARTS,
    "blob_objects": BLOB_OBJECTS,
    "tree_files": TREE_FILES,
    "tree_commands": TREE_COMMANDS,
    "file_metadata": FILE_METADATA,
    "replace_requests": REPLACE_REQUESTS,
}
