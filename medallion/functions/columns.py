"""Column expressions shared by many operators.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A full-match pattern for ISO calendar dates with two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Second seed of the row fingerprint, so its two 64-bit halves hash independently.
_SECOND_SEED = 0x2545F4914F6CDD1D



def q(name: str) -> Column:
    """Reference a top-level column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_string(dtype: T.DataType) -> bool:
    """Whether a Spark type holds text."""
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def strict_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real day; anything else is NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def strict_date(text: Column, pattern: str, shape: str) -> Column:
    """Parse ``text`` with ``pattern`` only when it fully matches regex ``shape``."""
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object, false otherwise, NULL for NULL.

    The parser stops at the end of the first value. So the text is parsed once as the only element of an array
    and once as the only member of an object: what follows the first value then breaks one of the two. Keys may
    repeat.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    member = F.from_json(F.concat(F.lit('{"w":'), text, F.lit("}")), "w string", strict)["w"]
    looks_like_object = text.rlike(r"\A[ \t\r\n]*\{")
    return F.when(text.isNotNull(), looks_like_object & (F.coalesce(F.size(element), F.lit(0)) == 1) & member.isNotNull())


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` for zone-less timestamps (no daylight-saving shifts)."""
    return epoch_micros_ntz(end) - epoch_micros_ntz(start)


def epoch_micros_ntz(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, from its date and clock fields.

    Built from field extraction only, so the session time zone never enters.
    """
    days = F.unix_date(F.to_date(ts)).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts)
    return (days * F.lit(86_400_000_000) + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("long"))


def ntz_from_epoch_micros(micros: Column) -> Column:
    """The zone-less timestamp ``micros`` microseconds after 1970-01-01 00:00:00."""
    days = F.floor(micros / F.lit(86_400_000_000))
    rest = micros - days * F.lit(86_400_000_000)
    day = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / F.lit(3_600_000_000)).cast("int"),
        F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)"))


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` for zone-less timestamps."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def money(amount: Column, scale: int = 2, precision: int = 38) -> Column:
    """Exact decimal value of a double amount; NULL for NULL, NaN and infinities."""
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return F.when(finite, amount.try_cast(T.DecimalType(precision, scale)))


def trim_lower(text: Column) -> Column:
    """Text trimmed of surrounding spaces and lower-cased."""
    return F.lower(F.trim(text))


def email_key(email: Column) -> Column:
    """Match key of an e-mail: without surrounding white space of any kind, lower-cased; '' becomes NULL."""
    key = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(key != "", key)


def _hashable(name: str, dtype: T.DataType) -> Column:
    c = q(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are one value for grouping; make them one value for hashing.
        return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(c)))
    if isinstance(dtype, (T.StructType, T.ArrayType)):
        return F.to_json(c)
    if isinstance(dtype, T.VariantType):
        return c.cast("string")
    return c


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of whole rows, NULL-aware.

    Rows equal in every column (NULL equal to NULL, NaN equal to NaN) get
    equal fingerprints; each column contributes its NULL flag as well as its
    value, so ``('a', NULL)`` and ``(NULL, 'a')`` differ. The 128 bits make an
    accidental collision negligible (about 1e-15 for a trillion rows), which
    lets distinct counts and duplicate detection shuffle 16 bytes per row
    instead of the row itself.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    names = list(columns) if columns is not None else list(df.columns)
    parts: list[Column] = []
    for name in names:
        parts.append(q(name).isNull())
        parts.append(_hashable(name, types[name]))
    if not parts:
        parts = [F.lit(0)]
    return F.xxhash64(*parts), F.xxhash64(F.lit(_SECOND_SEED), *parts)


def with_fingerprint(df: DataFrame, columns: Sequence[str] | None = None,
                     names: tuple[str, str] = ("_fp1", "_fp2")) -> DataFrame:
    """Add the two 64-bit halves of the row fingerprint as columns."""
    h1, h2 = row_fingerprint(df, columns)
    return df.withColumns({names[0]: h1, names[1]: h2})


def sum_ints(flags: Iterable[Column]) -> Column:
    """Sum of boolean flags as an int expression (0 for no flags).

    The additions form a balanced tree, so a table with hundreds of columns
    gives an expression of logarithmic depth rather than one deep chain.
    """
    terms = [flag.cast("int") for flag in flags]
    if not terms:
        return F.lit(0)
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def ntz_as_utc_instant(ts: Column) -> Column:
    """The instant whose UTC wall-clock time equals the zone-less timestamp (any session zone)."""
    return F.timestamp_micros(epoch_micros_ntz(ts))


def utc_instant_as_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_as_utc_instant`: the UTC wall-clock time of an instant."""
    return ntz_from_epoch_micros(F.unix_micros(ts))


def ntz_literal(moment) -> Column:
    """A zone-less timestamp literal with the wall-clock value of ``moment`` (its zone, if any, is ignored)."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())
