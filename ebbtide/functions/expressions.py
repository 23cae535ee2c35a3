"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from ebbtide.functions.schemas import COUNTED_TYPES, ENVELOPE

# An ISO-8601 date-time with an optional fraction of up to six digits and a
# `Z` or `+hh:mm` / `-hh:mm` zone.  Anything else is unreadable.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Leading or trailing Unicode white space, including tab, CR and LF.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A 64-bit id written as decimal digits, optionally negative when it came
# from a JSON number.
_ID_PATTERN = r"\A-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space; `trim` keeps tabs and CRs."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_instant(c: str | Column) -> Column:
    """Parse ISO-8601 text into a timestamp; NULL for any other text.

    Impossible dates and times (such as February 30th or hour 25) give NULL
    instead of failing the job.
    """
    text = _col(c)
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text, F.lit(_ISO_FORMAT))
    )


def is_unreadable_instant(c: str | Column) -> Column:
    """True when the text is present but does not parse as an instant."""
    text = _col(c)
    return text.isNotNull() & parse_instant(text).isNull()


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 of the week holding `ts`, in the session time zone."""
    return F.date_trunc("week", _col(ts))


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", _col(ts))


def event_id(c: str | Column) -> Column:
    """Decimal id text as a 64-bit integer; NULL when not a valid id."""
    text = _col(c)
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def type_count(type_col: str | Column, event_type: str) -> Column:
    """Number of rows of one event type; zero when there are none."""
    return F.count_if(_col(type_col) == F.lit(event_type))


def type_counts(type_col: str | Column = "type") -> list[Column]:
    """One count column per counted event type, named like `push_count`."""
    return [type_count(type_col, t).alias(name) for t, name in COUNTED_TYPES.items()]


def activity_score() -> Column:
    """pushes + 2 x pull requests + issues."""
    return (F.col("push_count") + 2 * F.col("pr_count") + F.col("issue_count")).cast("bigint")


def momentum_delta() -> Column:
    """Pushes minus their trailing baseline, a missing baseline read as 0."""
    return (F.col("push_count") - F.coalesce(F.col("push_count_4wk_avg"), F.lit(0.0))).cast(
        "double"
    )


# JSON as its standard has it: double quotes, and no NaN or infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def seal(text: str | Column) -> Column:
    return F.xxhash64(_col(text)).cast("string")


def parse_sealed(text: str | Column, item: DataType, before: str, after: str) -> Column:
    """Parse a list of a text's value and, between `before` and `after`, the text's hash.

    A parser stops where the list closes and ignores what follows.  A text
    that closes the list itself, or holds several values, lacks the hash in
    second place, and no text can hold its own hash.
    """
    whole = F.concat(F.lit("["), _col(text), F.lit(f",{before}"), seal(text), F.lit(f"{after}]"))
    return F.from_json(whole, ArrayType(item), STRICT_JSON)


def with_decoded(
    df: DataFrame, text_col: str, out_col: str = "ev", schema: StructType = ENVELOPE
) -> DataFrame:
    """Add the event in a JSON text, NULL unless the text is exactly one JSON object.

    Truncated or invalid JSON, text that is not UTF-8, arrays, bare values,
    several objects and text around an object all give NULL.  Each text is
    parsed once: Catalyst can't push predicates through a one-element
    `explode`, and would else parse again for a filter on decoded fields.
    """
    sealed = StructType([*schema.fields, StructField("seal", StringType())])
    parsed = F.explode(F.array(parse_sealed(text_col, sealed, '{"seal":"', '"}')))
    text, (event, end) = F.col(text_col), (F.get("_parsed", F.lit(i)) for i in (0, 1))
    is_object = (
        text.rlike(r"\A\s*\{") & F.is_valid_utf8(text)
        & (F.size("_parsed") == 2) & end["seal"].eqNullSafe(seal(text))
    )
    return (
        df.withColumn("_parsed", parsed)
        .withColumn(out_col, F.when(is_object, F.struct(*(event[f].alias(f) for f in schema.names))))
        .drop("_parsed")
    )


def iso_text(ts: str | Column) -> Column:
    """Render a timestamp as ISO-8601 UTC text with microseconds and `Z`."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
