"""Business cleaning rules and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.config import DEFAULT_FILLS, RunClock
from medallion.functions.columns import is_string, q, strict_iso_date, with_fingerprint
from medallion.operators.standardize import ensure_new_columns

PARTITION_COLUMNS = ("year", "month", "day")


def fill_defaults(df: DataFrame, fills: Mapping[str, object] = DEFAULT_FILLS) -> DataFrame:
    """Replace NULLs (and NaN in floating columns) by per-column defaults.

    Only columns present in ``df`` are filled; '' is kept. A default whose
    type does not suit its column is rejected rather than silently ignored.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    changes: dict[str, Column] = {}
    for name, value in fills.items():
        if name not in types:
            continue
        dtype = types[name]
        c = q(name)
        if is_string(dtype):
            if not isinstance(value, str):
                raise TypeError(f"default for string column {name!r} must be text, got {value!r}")
            changes[name] = F.coalesce(c, F.lit(value))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            if not isinstance(value, (int, float)) or isinstance(value, bool):
                raise TypeError(f"default for numeric column {name!r} must be a number, got {value!r}")
            changes[name] = F.when(c.isNull() | F.isnan(c), F.lit(value).cast(dtype)).otherwise(c)
        elif isinstance(dtype, T.NumericType):
            if not isinstance(value, (int, float)) or isinstance(value, bool):
                raise TypeError(f"default for numeric column {name!r} must be a number, got {value!r}")
            changes[name] = F.coalesce(c, F.lit(value).cast(dtype))
        else:
            raise TypeError(f"no default filling for column {name!r} of type {dtype.simpleString()}")
    return df.withColumns(changes) if changes else df


def amount_bucket(amount: Column) -> Column:
    """'high' above 1000, 'medium' above 100, else 'low' (NULL and negatives are low)."""
    return F.when(amount > 1000, "high").when(amount > 100, "medium").otherwise("low")


def bucket_amount(df: DataFrame, column: str = "amount", output: str = "amount_category") -> DataFrame:
    """Add the amount bucket column when the amount column exists."""
    if column not in df.columns:
        return df
    ensure_new_columns(df, [output])
    return df.withColumn(output, amount_bucket(q(column)))


def parse_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Parse ``yyyy-MM-dd`` text in place; text that is not a real day becomes NULL."""
    if column not in df.columns:
        return df
    return df.withColumn(column, strict_iso_date(q(column)))


def drop_invalid_rows(df: DataFrame, required: Sequence[str] = ("processed_timestamp",)) -> DataFrame:
    """Drop rows where any required column (that exists) is NULL."""
    present = [c for c in required if c in df.columns]
    return df.dropna(subset=present) if present else df


def derive_partition_columns(df: DataFrame, clock: RunClock) -> DataFrame:
    """Add year, month and day of the run's processing instant (UTC)."""
    ensure_new_columns(df, PARTITION_COLUMNS)
    d = clock.run_date
    return df.withColumns({
        "year": F.lit(d.year).cast("int"),
        "month": F.lit(d.month).cast("int"),
        "day": F.lit(d.day).cast("int"),
    })


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per distinct whole row (NULL equal to NULL, NaN equal to NaN)."""
    return df.distinct()


def distinct_rows_projected(df: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Project ``keep`` from the distinct whole rows of ``df``.

    Duplicates are found by the 128-bit row fingerprint, so the shuffle
    carries only the kept columns and the fingerprint instead of whole rows;
    copies collapse map-side before the exchange. The kept columns are
    functions of the row, so grouping by them together with the fingerprint
    equals grouping by the fingerprint, and the plan stays a hash aggregate.
    """
    marked = with_fingerprint(df)
    kept = marked.select(*[q(k) if isinstance(k, str) else k for k in keep], "_fp1", "_fp2")
    return kept.distinct().drop("_fp1", "_fp2")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` (ties: greatest whole row).

    Implemented as a max over a struct (ordering values first, then the row),
    so partial aggregation keeps one candidate per key per task before the
    shuffle: a key holding a third of all rows never lands whole in one task.
    NULL ordering values rank lowest.
    """
    payload = [c for c in df.columns]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[q(c).alias(f"_c{i}") for i, c in enumerate(payload)])
    best = df.groupBy(*[q(k) for k in keys]).agg(F.max(ordered).alias("_best"))
    return best.select(*[F.col(f"_best._c{i}").alias(c) for i, c in enumerate(payload)])


def dedup_by_key(df: DataFrame, keys: Sequence[str] = ("id", "timestamp"),
                 order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key value, NULL keys equal to each other.

    The survivor is the latest delivery: greatest ``ingested_at``, then the
    greatest ``source_file`` (or the given ``order``).
    """
    if order is None:
        order = [q("ingested_at"), q("source_file")]
    return latest_per_key(df, keys, order)


# --- reference SQL (DuckDB) over the raw record feed ---------------------------------------------

# Distinct whole rows of raw_records.
DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM raw_records"

# Latest delivery per (id, timestamp).
DEDUP_BY_KEY_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, "timestamp" ORDER BY ingested_at DESC, source_file DESC,
                                 user_id DESC, status DESC, category DESC, amount DESC, description DESC,
                                 "date" DESC, region DESC, attrs DESC) AS k
  FROM raw_records)
WHERE k = 1
"""
