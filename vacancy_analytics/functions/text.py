"""Text cleaning, keys and time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from vacancy_analytics.config import SPACES, UNKNOWN

# A posting time must start with a full calendar date; an optional time of day
# and an optional offset may follow.  Anything else has no posting time.
_ISO_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"
_ISO_DATE_TIME_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Strip the configured space characters from both ends; empty becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(SPACES)), F.lit(""))


def company_key(company_name: Column | str) -> Column:
    """Lower-case employer key of a cleaned name, '__UNKNOWN__' when missing.

    Dotted capital I and capital sigma are mapped to 'i' and 'σ' first, so the
    key does not depend on the position of a sigma in a word.
    """
    name = _col(company_name)
    return F.coalesce(F.lower(F.translate(name, "İΣ", "iσ")), F.lit(UNKNOWN))


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall-clock time (timestamp_ntz) of an instant, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(utc_wall_clock(ts))


def parse_posting_time(created: Column | str) -> Column:
    """Instant of an ISO-8601 posting time, or NULL.

    Surrounding spaces are removed.  An offset is honoured, a time without one
    is read as UTC and a date alone is midnight UTC.  Other text gives NULL.
    """
    text = clean(created)
    normalised = (
        F.when(text.rlike(_ISO_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_ISO_DATE_TIME), F.concat(text, F.lit("Z")))
        .when(text.rlike(_ISO_DATE_TIME_ZONED), text)
    )
    return normalised.try_cast("timestamp")


def date_key(day: Column) -> Column:
    """Integer yyyymmdd of a date; NULL stays NULL."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


_END = "end of text"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _listed(text: Column) -> Column:
    """The text as the first item of a JSON list and an end mark as the second.

    A parser stops at the end of the first value it finds, so a text with anything after
    its value would pass on its own; here the end mark is then missing or out of place.
    """
    return F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))


def json_document(text: Column) -> Column:
    """The value of a JSON text at path ``$[0]``; :func:`is_document` says whether it has one.

    Objects that repeat a member name are refused; :func:`plain_json` reads them.
    """
    return F.try_parse_json(_listed(text))


def is_document(parsed: Column) -> Column:
    """Whether a text read by :func:`json_document` is exactly one JSON value."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _END, F.lit(False))


def plain_json(text: Column) -> Column:
    """The text if it is exactly one JSON value, repeated member names allowed; else NULL."""
    items = F.from_json(_listed(text), "array<string>", _STRICT_JSON)
    return F.when(F.try_element_at(items, F.lit(2)) == _END, text)


def read_plain_json(text: Column, kind: DataType) -> Column:
    """A JSON text as ``kind``.  Of repeated members the last counts; a part of another type is NULL."""
    if isinstance(kind, StructType):
        members = F.from_json(text, ", ".join(f"`{f.name}` string" for f in kind.fields), _STRICT_JSON)
        return F.struct(*[read_plain_json(members[f.name], f.dataType).alias(f.name) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return F.transform(F.from_json(text, "array<string>", _STRICT_JSON), lambda item: read_plain_json(item, kind.elementType))
    return text.try_cast(kind)


def predicted_flag(raw_flag: Column | str, strict: bool = True) -> Column:
    """Salary-estimated flag: '1' true, '0' false, blank NULL.

    Other text fails the job, or gives NULL if not ``strict``.
    """
    flag = clean(raw_flag)
    return (
        F.when(flag == "1", F.lit(True))
        .when(flag == "0", F.lit(False))
        .when(flag.isNull() | F.lit(not strict), F.lit(None).cast("boolean"))
        .otherwise(
            F.raise_error(F.concat(F.lit("salary_is_predicted is neither 0 nor 1: "), flag)).cast("boolean")
        )
    )


def requested_category(search_params: Column | str) -> Column:
    """The category a stored posting's search asked for."""
    return F.get_json_object(_col(search_params), "$.category")

