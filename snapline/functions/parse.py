"""Tolerant typing of raw JSON record fields.

Records arrive as JSON text whose fields drift: numbers come as numbers or as
strings, field names change, values go missing or turn into junk such as
``"n/a"``. Every helper here maps a field's text to a typed column and turns
anything unusable into NULL rather than failing the job.

A record is parsed once, with ``from_json`` and a schema whose fields are all
strings: a string value comes back unquoted, any other value as its compact
JSON text. The casts below then apply one rule per target type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent text, optionally signed: '17', '-0.5', '.5', '1e3'.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# ISO 8601 date or date-time, optional fraction, optional 'Z' or numeric offset.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


# Field that receives the text of a record that is not valid JSON for an object.
_CORRUPT_FIELD = "_corrupt_record"
_MARK_FIELD = "_mark"


def as_double(text: Column) -> Column:
    """Text to DOUBLE; only plain decimal or exponent text within its range parses."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < F.lit(float("inf"))), number)


def as_integer(text: Column, kind: str = "int") -> Column:
    """Text to an integer type, rounding number text half away from zero.

    '17' and '17.0' give 17, '2.5' gives 3, '-2.5' gives -3; out-of-range,
    empty and non-numeric text give NULL.
    """
    # Without an exponent the first digit of the fraction decides; the rest is cut, not rounded.
    short = F.regexp_replace(text, r"^([+-]?[0-9]*[.][0-9])[0-9]*$", "$1")
    exact = short.try_cast("decimal(38,18)")
    return F.when(text.rlike(NUMBER_PATTERN), F.round(exact, 0).try_cast(kind))


def as_timestamp(text: Column) -> Column:
    """ISO text to TIMESTAMP_NTZ; a written offset is dropped, keeping wall-clock time."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def as_boolean(text: Column) -> Column:
    """JSON true/false, or the text 'true'/'false' in any case, to BOOLEAN."""
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def nested_text(json_text: Column, path: str) -> Column:
    """Text of a nested field of a JSON object held as text; NULL for non-objects."""
    return F.when(F.ltrim(json_text).startswith("{"), F.get_json_object(json_text, path))


def scaled(value: Column, divisor: float) -> Column:
    """Convert raw units (for example rao) by dividing, which rounds like the source data."""
    return value / F.lit(divisor)


def is_json_object(rec: Column) -> Column:
    """True when the record text is a JSON object (cheap prefix test)."""
    return F.ltrim(rec).startswith("{")


def parse_records(records, rec: str, fields: Sequence[str], keep: Sequence[str] = ()):
    """Parse each record's JSON text into column ``j`` (a struct of texts).

    ``j`` is NULL unless the whole text is one JSON object; of a repeated key the last value counts. To see text behind
    the object, the record is parsed between two marks in an array. Text that ends the array itself
    parts the marks, and it cannot bring its own, which hold the hash of the whole record. The parse sits inside a
    generator so that later filters on parsed fields cannot be pushed below it and re-parse the text.
    """
    names = ", ".join(f"`{name}`: STRING" for name in (*fields, _MARK_FIELD))
    options = {"columnNameOfCorruptRecord": _CORRUPT_FIELD, "allowSingleQuotes": "false"}
    hashed = F.xxhash64(rec).cast("string")
    mark = F.concat(F.lit(f'{{"{_MARK_FIELD}":"'), hashed, F.lit('"}'))
    text = F.concat(F.lit('{"r":['), mark, F.lit(","), F.col(rec), F.lit(","), mark, F.lit("]}"))
    parsed = F.from_json(text, f"r ARRAY<STRUCT<{names}>>, {_CORRUPT_FIELD} STRING", options)
    row = F.struct(*[F.col(c) for c in keep], parsed.alias("_parsed"), hashed.alias("_hash"))
    found = F.col("_parsed.r")
    marked = [F.get(found, F.lit(i)).getField(_MARK_FIELD) == F.col("_hash") for i in (0, 2)]
    whole = F.col(f"_parsed.{_CORRUPT_FIELD}").isNull() & (F.size(found) == 3) & marked[0] & marked[1]
    return records.select(F.inline(F.array(row))).select(
        *keep, F.when(whole, F.get(found, F.lit(1)).dropFields(_MARK_FIELD)).alias("j")
    )
