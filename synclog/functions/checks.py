"""Field rules as Column expressions.

All checks are built-in Spark expressions, so they run inside whole-stage code
generation; none of them calls Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# uuid text: 8-4-4-4-12 hex digits in either case and nothing else.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# A content or attribute hash: exactly 64 hex digits in either case.
HASH_PATTERN = r"\A[0-9a-fA-F]{64}\z"
# Lower-case uuid text, as the catalog stores ids.
LOWER_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# An integer as text: optional minus sign and decimal digits.
INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(c) -> Column:
    """True when the text is uuid text; false for null."""
    c = _col(c)
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def is_lower_uuid(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(LOWER_UUID_PATTERN), F.lit(False))


def is_hash64(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(HASH_PATTERN), F.lit(False))


# Strict JSON: no single quotes, bare names, comments, NaN, leading zeros, stray
# backslash escapes or raw control characters.  Duplicate object keys are allowed.
STRICT_JSON = {
    "allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowComments": "false",
    "allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false", "allowUnquotedControlChars": "false",
}


def _whole_json_value(c: Column, openers) -> Column:
    """True when the whole text is one JSON value starting with one of ``openers``.

    Spark's JSON parsers stop after the first complete value, so ``{} x`` or ``{},1``
    would pass a plain parse.  The text is therefore parsed as ``[<text>,"<md5>"]``:
    only when it is exactly one value does the array have two elements, the second
    being the text's own digest, which the text cannot contain.  Scalars are rejected
    by the first non-blank character.
    """
    tag = F.md5(c)
    arr = F.from_json(F.concat(F.lit("["), c, F.lit(',"'), tag, F.lit('"]')), "array<string>", STRICT_JSON)
    first_char = F.substring(F.ltrim(c, F.lit(" \t\n\r")), 1, 1)
    return F.coalesce((F.size(arr) == 2) & (F.element_at(arr, 2) == tag) & first_char.isin(*openers), F.lit(False))


def is_json_container(c) -> Column:
    """True when the whole text is one JSON object or array (surrounding whitespace allowed)."""
    return _whole_json_value(_col(c), ("{", "["))


def is_json_object(c) -> Column:
    """True when the whole text is one JSON object."""
    return _whole_json_value(_col(c), ("{",))


def upper_sha256(c) -> Column:
    """Upper-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.upper(F.sha2(_col(c), 256))


def sorted_names(*pairs) -> Column:
    """Sorted array of the names whose condition holds: ``pairs`` are (name, Column).

    Conditions of a repeated name are OR-ed and names are laid out in byte order up
    front, so the array is built by ``concat_ws``/``split`` inside code generation
    instead of sorting and de-duplicating arrays per row.
    """
    by_name = {}
    for name, cond in pairs:
        c = F.coalesce(cond, F.lit(False))
        by_name[name] = by_name[name] | c if name in by_name else c
    joined = F.concat_ws(",", *[F.when(by_name[n], F.lit(n)) for n in sorted(by_name)])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
