"""Publishing silver while the bronze attributes drift: schema evolution by batch.

Bronze ``attrs`` is JSON text whose fields appear, change type and disappear over time. The fields of each monthly batch are
compared with the table's schema so far:

* a field never seen before is **added**;
* a field whose values now have a wider type is **widened** (number to text when a field carries both);
* a field missing from a batch is **retired** for that batch and stays a nullable column.

The log of these changes needs only the fields and types per batch. The table is then written once, partitioned by
batch, with the attributes as typed ``attrs_<path>`` columns of the final schema. Every value is read from the stored
JSON text, so a number in a widened column keeps the digits it was written with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.functions.columns import is_json_object, q
from medallion.operators.drift import field_types
from medallion.sources.writers import write_partitioned_parquet

#: Attribute paths that may become columns; the others share the map column ``OTHERS``.
MOST_COLUMNS = 1000
OTHERS = "other_attrs"

# Spark type of an attribute from the set of JSON types its values take.
_SINGLE_TYPES = {"number": "double", "string": "string", "boolean": "boolean"}
# Widening order: a field keeps the widest type it has had.
_WIDTH = {"boolean": 0, "double": 1, "string": 2}


def spark_type(json_types: str) -> str | None:
    """Column type for a field's comma-joined JSON type set; None for pure objects (containers)."""
    kinds = set(json_types.split(",")) - {"null"}
    if kinds == {"object"}:
        return None
    if len(kinds) == 1 and next(iter(kinds)) in _SINGLE_TYPES:
        return _SINGLE_TYPES[next(iter(kinds))]
    return "string"


def column_name(field: str) -> str:
    """Column name of an attribute path: 'geo.lat' becomes 'attrs_geo_lat'."""
    return "attrs_" + "".join(ch if ch.isalnum() else "_" for ch in field)


def evolve(schema: dict[str, str], batch: dict[str, str]) -> tuple[dict[str, str], list[tuple]]:
    """Merge one batch's field types into the table schema; returns the new schema and its changes."""
    out = dict(schema)
    changes = []
    for field, typ in sorted(batch.items()):
        old = out.get(field)
        if old is None:
            out[field] = typ
            changes.append((field, "added", None, typ))
        elif old != typ and _WIDTH[typ] > _WIDTH[old]:
            out[field] = typ
            changes.append((field, "widened", old, typ))
        elif old != typ and _WIDTH[typ] < _WIDTH[old]:
            changes.append((field, "narrowed_kept", old, old))
    for field in sorted(set(schema) - set(batch)):
        changes.append((field, "retired", schema[field], None))
    return out, changes


def attribute_names(schema: dict[str, str]) -> dict[str, str]:
    """Column name of each attribute path; paths that differ only in case or punctuation get a number added."""
    names: dict[str, str] = {}
    used: set[str] = set()
    for field in sorted(schema):
        name, n = column_name(field), 1
        while name.lower() in used:
            n += 1
            name = f"{column_name(field)}_{n}"
        used.add(name.lower())
        names[field] = name
    return names


def with_attributes(rows: DataFrame, attrs: Column, schema: dict[str, str]) -> DataFrame:
    """``rows`` with a typed column per attribute path of ``schema``, read from the JSON text.

    Each object is parsed once, for all its members together; of members that repeat a name the last counts. A dotted path
    may be nested objects, names that hold dots, or both.
    """
    paths = sorted(set(schema) | {f[:k] for f in schema for k, c in enumerate(f) if c == "."})
    values: dict[str, list[str]] = {p: [] for p in paths}
    base, found = rows.columns, rows.withColumn("_object", F.when(is_json_object(attrs), attrs))
    for depth in range(-1, max((p.count(".") for p in paths), default=0)):
        objects = [""] if depth < 0 else [p for p in paths if p.count(".") == depth and any(f.startswith(p + ".") for f in paths)]
        for place in objects:
            members = [p for p in paths if place == "" or p.startswith(place + ".")]
            text = F.col("_object") if place == "" else F.coalesce(*map(q, values[place]))
            names = [p[len(place) + 1 if place else 0:] for p in members]
            parsed = F.from_json(text, T.StructType([T.StructField(n, T.StringType()) for n in names]))
            kept = found.columns
            # Names may differ in case alone, so the members are unfolded in order and renamed at once.
            fresh = [f"_member_{len(kept)}_{k}" for k in range(len(names))]
            found = found.withColumn("_parsed", parsed).select(*map(q, kept), "_parsed.*").toDF(*kept, *fresh)
            for member, column in zip(members, fresh, strict=True):
                values[member].append(column)
    names = attribute_names(schema)
    typed = [F.coalesce(*map(q, values[f])).try_cast(t).alias(names[f]) for f, t in sorted(schema.items())]
    return found.select(*map(q, base), *typed)


def _typed_fields(rows: DataFrame, batch: Column, attrs_col: str) -> tuple[DataFrame, DataFrame]:
    """Per batch and attribute path its ``width`` (a place in ``_WIDTH``) and rows; and all batches."""
    keyed = rows.select(batch.alias("batch_month"), q(attrs_col).alias("_j"))
    per_field, per_batch = field_types(keyed, "batch_month", "_j")
    kinds = F.array_join(F.array_remove(F.split("types", ","), "null"), ",")
    width = F.when(kinds == "boolean", 0).when(kinds == "number", 1).otherwise(2)
    typed = per_field.where(F.col("batch").isNotNull() & (kinds != "object")).select("batch", "field", width.alias("width"),
                                                                                     "rows_holding")
    return typed, per_batch.where(F.col("batch").isNotNull()).select("batch")


def _changes(typed: DataFrame, batches: DataFrame) -> DataFrame:
    """The changes that ``evolve`` finds from batch to batch, for all attribute paths at once."""
    since = typed.groupBy("field").agg(F.min("batch").alias("since"))
    every = since.join(F.broadcast(batches), F.col("batch") >= F.col("since")).join(typed, ["batch", "field"], "left")
    earlier = Window.partitionBy("field").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    every = every.withColumn("old", F.max("width").over(earlier))
    name = lambda width: F.when(width == 0, "boolean").when(width == 1, "double").when(width == 2, "string")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("width").isNull(), "retired")
              .when(F.col("width") > F.col("old"), "widened").when(F.col("width") < F.col("old"), "narrowed_kept"))
    return (every.select(F.col("batch").alias("batch_month"), "field", change.alias("change"), name(F.col("old")).alias("from_type"),
                         name(F.when(F.col("width").isNotNull(), F.greatest("width", "old"))).alias("to_type"))
            .where("change IS NOT NULL"))


def plan_evolution(rows: DataFrame, batch: Column, attrs_col: str = "attrs") -> DataFrame:
    """The log of changes of all attribute paths, batch by batch."""
    return _changes(*_typed_fields(rows, batch, attrs_col))


def _columns(typed: DataFrame, most: int) -> tuple[dict[str, str], list[str] | None]:
    """Final types of the ``most`` paths found in most rows, and the top-level names that these hold completely.

    The names are None if no path is left over.
    """
    fields = typed.groupBy("field").agg(F.max("width").alias("width"), F.sum("rows_holding").alias("n")).checkpoint()
    types = sorted(_WIDTH, key=_WIDTH.get)
    schema = {r["field"]: types[r["width"]] for r in fields.orderBy(F.desc("n"), "field").limit(most).collect()}
    if fields.count() <= most:
        return schema, None
    tops = {f.split(".")[0] for f in schema}
    top = F.split_part("field", F.lit("."), F.lit(1))
    chosen = typed.sparkSession.createDataFrame([(f,) for f in schema], "field string")
    split = (fields.join(chosen, "field", "left_anti").select(top.alias("top")).distinct()
             .join(typed.sparkSession.createDataFrame([(t,) for t in tops], "top string"), "top", "left_semi"))
    return schema, sorted((tops | set(schema)) - {r["top"] for r in split.collect()})


def publish_evolving(rows: DataFrame, path: str, batch: Column, attrs_col: str = "attrs",
                     most_columns: int = MOST_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Publish ``rows`` into ``path``, partitioned by ``batch_month``, with their attributes as columns.

    If there are more than ``most_columns`` attribute paths, the map ``other_attrs`` holds the top-level attributes that the
    columns do not hold completely, as text.

    Returns the published table and the evolution log, which is also written to ``<path>_evolution``.
    """
    typed, batches = _typed_fields(rows, batch, attrs_col)
    log = _changes(typed, batches)
    schema, held = _columns(typed, most_columns)
    others = [] if held is None else [F.map_filter(
        F.from_json(F.when(is_json_object(q(attrs_col)), q(attrs_col)), "map<string,string>"),
        lambda name, _: ~name.isin(held)).alias(OTHERS)]
    keyed = rows.select("*", *others, batch.alias("batch_month"))
    table = with_attributes(keyed, q(attrs_col), schema)
    write_partitioned_parquet(table, path, ["batch_month"])
    log.write.mode("overwrite").json(f"{path.rstrip('/')}_evolution")
    return rows.sparkSession.read.schema(table.schema).parquet(path), log
