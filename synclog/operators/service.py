"""Serve a log of mixed requests: type each route's fields, and count what journal reads return.

File, account and content requests change separate tables, so each kind is applied on its own.
Only journal reads look at what other requests wrote before them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclog.functions.checks import is_uuid
from synclog.operators.accounts import INSERT_FIELDS, NON_KEY
from synclog.operators.journal import TAIL_LIMIT, valid_sync_requests
from synclog.schemas import ACCOUNT_COLUMNS
from synclog.sources.requests import whole_number


def _field(name: str) -> Column:
    return F.element_at("fields", F.lit(name))


def account_requests(decoded: DataFrame) -> DataFrame:
    """Account commands from decoded requests; ``refused`` is 409 where a value does not fit its type.

    A command that lacks what its operation needs is left for the account rules to refuse.
    """
    op = F.substring_index("op", "_", -1)
    typed = {name: _field(name) for name in ACCOUNT_COLUMNS}
    typed["accountuid"] = F.when(op == "update", F.col("path_arg")).otherwise(_field("accountuid"))
    typed["isdeleted"] = F.when(_field("isdeleted") == "true", True).when(_field("isdeleted") == "false", False)
    for name in ("logintime", "changetime", "createtime"):
        typed[name] = whole_number(_field(name))
    misfit = F.lit(False)
    for name in ("isdeleted", "logintime", "changetime", "createtime"):
        misfit = misfit | (_field(name).isNotNull() & typed[name].isNull())
    supplied = F.map_keys("fields")
    has = lambda names: [F.array_contains(supplied, name) for name in names]
    complete = F.when(op == "insert", F.forall(F.array(*has(INSERT_FIELDS)), lambda x: x)).otherwise(F.exists(F.array(*has(NON_KEY)), lambda x: x))
    refused = F.when(misfit & complete & F.coalesce(is_uuid(typed["accountuid"]), F.lit(False)), 409)
    return decoded.filter(F.col("op").isin("account_insert", "account_update")).select(
        "seq", "request_time", op.alias("op"), supplied.alias("supplied"), refused.alias("refused"),
        *[value.alias(name) for name, value in typed.items()])


def content_requests(decoded: DataFrame) -> DataFrame:
    """Content commands from decoded requests; a size that is no 64-bit integer is null."""
    return decoded.filter(F.col("op") == "content_put").select(
        "seq", "request_time", F.lit("put").alias("op"), _field("name").alias("name"), whole_number(_field("size")).alias("size"))


def journal_requests(decoded: DataFrame) -> DataFrame:
    """Sync requests from decoded requests, numbered by seq; ``fileuid`` may be one id or a list."""
    text = _field("fileuid")
    listed = F.transform(F.from_json(text, "array<string>"), lambda x: F.coalesce(x, F.lit("")))
    files = F.when(text.startswith("["), F.coalesce(listed, F.array(text))).when(text.isNotNull(), F.array(text))
    return decoded.filter(F.col("op").isin("tail", "latest")).select(
        F.col("seq").alias("request_id"), F.col("op").alias("mode"), whole_number(F.col("path_arg")).alias("cursor"),
        _field("deviceuid").alias("deviceuid"), _field("accountuid").alias("accountuid"), files.alias("fileuids"))


def _first_after_any_cursor(journal: DataFrame, written: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Entries with the id ``before`` that stands k places earlier in their group.

    The entries with ``before <= cursor < journalid`` are then the first k after a cursor, so a read
    meets at most k per group.  Every request sees the whole older journal, of which the newest k do.
    """
    group = Window.partitionBy(*keys)
    newest = journal.withColumn("n", F.row_number().over(group.orderBy(F.desc("journalid")))).filter(F.col("n") <= k).drop("n")
    both = newest.unionByName(written)
    return both.withColumn("before", F.coalesce(F.lag("journalid", k).over(group.orderBy("journalid")), F.lit(-1)))


def entries_returned(journal: DataFrame, written: DataFrame, requests: DataFrame, tail_limit: int = TAIL_LIMIT) -> DataFrame:
    """How many entries each valid sync request returns, given the entries written before it.

    ``written``: new entries with the ``seq`` of the command that wrote each; a request sees those
    with a smaller seq than its own ``request_id``.
    """
    ids = ["journalid", *[F.lower(c).alias(c[0]) for c in ("fileuid", "accountuid", "deviceuid")]]
    old = journal.select(*ids, F.lit(None).cast("long").alias("seq"))
    new = written.select(*ids, "seq")
    valid = valid_sync_requests(requests)
    by_account = valid.filter(F.col("fileuids").isNull())
    by_file = valid.filter(F.col("fileuids").isNotNull()).withColumn("file", F.explode("fileuids"))
    passing = ((F.col("journalid") > F.col("cursor")) & (F.col("before") <= F.col("cursor")) & (F.col("d") != F.col("deviceuid"))
               & (F.col("seq").isNull() | (F.col("seq") < F.col("request_id"))))
    in_account = F.col("accountuid").isNull() | (F.col("a") == F.col("accountuid"))
    found = None
    for mode, k in (("tail", tail_limit), ("latest", 1)):
        per_file = _first_after_any_cursor(old, new, ["a", "d", "f"], k)
        per_account = _first_after_any_cursor(old, new, ["a", "d"], k) if mode == "tail" else per_file
        hits = by_account.filter(F.col("mode") == mode).join(per_account, (F.col("a") == F.col("accountuid")) & passing).select("request_id", "f")
        hits = hits.unionByName(by_file.filter(F.col("mode") == mode).join(per_file, (F.col("f") == F.col("file")) & in_account & passing).select("request_id", "f"))
        count = F.least(F.count("f"), F.lit(tail_limit)) if mode == "tail" else F.count_distinct("f")
        counted = hits.groupBy("request_id").agg(count.cast("long").alias("entries"))
        found = counted if found is None else found.unionByName(counted)
    return valid.select("request_id").join(found, "request_id", "left").select("request_id", F.coalesce("entries", F.lit(0)).alias("entries"))
