"""Schema standardization: column names, audit columns and the record fingerprint."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.config import DATA_SOURCE, ETL_VERSION, RunClock
from medallion.functions.columns import q

AUDIT_COLUMNS = ("processed_timestamp", "processing_date", "data_source", "etl_version", "record_hash")


class ColumnCollisionError(ValueError):
    """Two input columns, or an input and an added column, would share a name."""


def standard_name(name: str) -> str:
    """Lower-case a name and turn each space, '-' and '.' into '_' (no trimming)."""
    return name.lower().replace(" ", "_").replace("-", "_").replace(".", "_")


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Rename every top-level column to its standard name in one projection.

    Raises :class:`ColumnCollisionError` naming the columns when two names
    standardize to the same result.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    for name in df.columns:
        groups[standard_name(name)].append(name)
    clashes = {new: olds for new, olds in groups.items() if len(olds) > 1}
    if clashes:
        detail = "; ".join(f"{olds} -> {new!r}" for new, olds in clashes.items())
        raise ColumnCollisionError(f"standardized column names collide: {detail}")
    return df.select(*[q(c).alias(standard_name(c)) for c in df.columns])


def ensure_new_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Refuse to silently replace an input column with an added one."""
    taken = [n for n in names if n in df.columns]
    if taken:
        raise ColumnCollisionError(f"added columns would replace input columns: {taken}")


def _hash_text(name: str, dtype: T.DataType) -> Column:
    c = q(name)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def record_hash_text(df: DataFrame, columns: Sequence[str] | None = None, null_safe: bool = False) -> Column:
    """The text that :func:`record_hash` digests."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(df.columns)
    texts = [_hash_text(n, types[n]) for n in names]
    if null_safe:
        return F.to_json(F.array(*texts)) if texts else F.lit("[]")
    return F.concat_ws("|", *texts)


def record_hash(df: DataFrame, columns: Sequence[str] | None = None, null_safe: bool = False) -> Column:
    """Hex SHA-256 of the columns' text joined by '|', in schema order.

    The default skips NULLs, like ``concat_ws``: rows equal in every column
    always share a hash, but ('a', NULL) and (NULL, 'a') do too. ``null_safe``
    encodes each value as a JSON array element instead, so NULLs and
    separators inside values can no longer make different rows collide; use it
    when the hash serves as a key.
    """
    return F.sha2(record_hash_text(df, columns, null_safe), 256)


def add_audit_columns(df: DataFrame, clock: RunClock, hash_columns: Sequence[str] | None = None) -> DataFrame:
    """Add the processing instant and date, the source and version tags and the record hash.

    All values derive from one run clock, so every action sees the same
    values; the hash covers ``hash_columns`` (all input columns by default).
    """
    ensure_new_columns(df, AUDIT_COLUMNS)
    return df.withColumns({
        "processed_timestamp": F.lit(clock.utc).cast(T.TimestampType()),
        "processing_date": F.lit(clock.run_date).cast(T.DateType()),
        "data_source": F.lit(DATA_SOURCE),
        "etl_version": F.lit(ETL_VERSION),
        "record_hash": record_hash(df, hash_columns),
    })
