"""Where on the map claims cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.functions.columns import is_json_object, q, trim_lower, with_fingerprint
from medallion.operators.drift import json_type
from medallion.session import shared_dir


def risk_grid(raw: DataFrame) -> DataFrame:
    """Claim share per one-degree cell and its neighbours, relative to all cells.

    Reads ``geo.lat`` and ``geo.lon`` of the JSON attributes; exact copies of a record count once. Cells are summed first,
    and each then adds its sums to the nine cells around it, so no records are compared with each other.
    """
    shared_dir(raw.sparkSession)
    # Reading only the named members makes no demands on the others, which may repeat.
    located = with_fingerprint(raw).select("category", "_fp1", "_fp2", F.when(
        is_json_object(q("attrs")), F.from_json(q("attrs"), "geo struct<lat variant, lon variant>")).alias("_read"))
    number = {n: F.when(json_type(F.col("_read")["geo"][n]) == "number",
                        F.try_variant_get(F.col("_read")["geo"][n], "$", "double")) for n in ("lat", "lon")}
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    places = located.select("category", "_fp1", "_fp2", *[value.alias(n) for n, value in number.items()]).select(
        *[F.when(valid, F.floor(n).cast("int")).alias(f"{n}_cell") for n in ("lat", "lon")],
        F.coalesce(trim_lower(q("category")) == "claim", F.lit(False)).alias("claim"), "_fp1", "_fp2").distinct()
    # Records without a place are dropped from the stored sums: a filter before that would be moved in front of the parsing
    # and parse each text again for every comparison. The sums are read three times below, the records once.
    cells = (places.groupBy("lat_cell", "lon_cell")
             .agg(F.count(F.lit(1)).alias("records"), F.count_if("claim").alias("claims"))
             .checkpoint().where(F.col("lat_cell").isNotNull()))
    near = F.sequence(F.lit(-1), F.lit(1))
    area = (cells.withColumn("_a", F.explode(near)).withColumn("_o", F.explode(near))
            .groupBy((F.col("lat_cell") + F.col("_a")).alias("lat_cell"),
                     (F.col("lon_cell") + F.col("_o")).alias("lon_cell"))
            .agg(F.sum("records").alias("area_records"), F.sum("claims").alias("area_claims")))
    total = cells.agg(F.sum("records").alias("records"), F.sum("claims").alias("claims")).first()
    share = total["claims"] / total["records"] if total["records"] else 0
    risk = F.col("area_claims") / F.col("area_records") / F.lit(share) if share else F.lit(None).cast("double")
    return cells.join(area, ["lat_cell", "lon_cell"]).withColumn("relative_risk", risk)
