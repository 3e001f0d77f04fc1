"""Models, fuzzy matching, anomaly scores and schema evolution."""

from __future__ import annotations

import unicodedata
from datetime import datetime

from pyspark.sql import functions as F

from medallion import runs
from medallion.operators import anomaly, identity, models
from medallion.plans import evolution


def test_lapse_model_beats_chance_on_held_out_donors(spark, sf001):
    gifts = spark.read.parquet(f"{sf001}/gifts.parquet")
    scored, held = models.give_again_scores(gifts, datetime(2024, 6, 1), datetime(2024, 7, 1))
    counts = {r.label: r["count"] for r in held.groupBy("label").count().collect()}
    value = models.auc(held, "give_score", "label")
    if counts.get(True, 0) >= 50 and counts.get(False, 0) >= 50:
        assert value >= 0.65
    population = gifts.where(F.col("donor_record_id").isNotNull() & (F.col("gift_ts") < "2024-06-01")) \
        .select("donor_record_id").distinct().count()
    assert scored.count() == population
    assert scored.where((F.col("give_score") < 0) | (F.col("give_score") > 1)).count() == 0


def test_fraud_scores_cover_every_claim_and_repeat(spark, sf001):
    first = {r.claim_id: r.fraud_score for r in runs.claim_fraud_model(spark, sf001).collect()}
    second = {r.claim_id: r.fraud_score for r in runs.claim_fraud_model(spark, sf001).collect()}
    assert first.keys() == second.keys()
    assert all(abs(first[k] - second[k]) < 1e-9 and 0.0 <= first[k] <= 1.0 for k in first)
    claims = spark.read.parquet(f"{sf001}/claims.parquet").select("claim_id").distinct().count()
    assert len(first) == claims


def test_fuzzy_matching_joins_misspelled_people(spark):
    # Made-up donor records: 1 and 2 are one person with a misspelled surname and another e-mail;
    # 3 shares only a common city with them.
    rows = [(1, "Jana", "Müller", "jana.mueller@a.test", "+1 (555) 111-2233", "Riverton", "12345"),
            (2, "Jana", "Muller", "j.muller77@b.test", None, "Riverton", "12 345"),
            (3, "Omar", "Quayle", "omar@c.test", None, "Riverton", "99999")]
    df = spark.createDataFrame(rows, "record_id long, first_name string, last_name string, email string, "
                                     "phone string, city string, postcode string")
    got = {r.record_id: r.match_group_id for r in identity.fuzzy_matches(df).collect()}
    assert got[1] == got[2] == 1 and got[3] == 3


def test_anomaly_scores_flag_an_extreme_amount(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_records.parquet")
    odd = raw.limit(1).withColumn("id", F.lit(-1).cast("bigint")).withColumn("amount", F.lit(9.9e9)) \
        .withColumn("category", F.lit("premium"))
    scored = anomaly.anomaly_scores(raw.unionByName(odd))
    row = scored.where(F.col("id") == -1).first()
    assert "amount" in row.reasons and row.anomaly_score > 1
    assert scored.count() == raw.count() + 1


def test_schema_evolution_rules():
    schema, changes = evolution.evolve({}, {"score": "double", "device": "string"})
    schema, changes = evolution.evolve(schema, {"score": "string", "channel": "string"})
    assert schema == {"score": "string", "device": "string", "channel": "string"}
    assert ("score", "widened", "double", "string") in changes
    assert ("device", "retired", "string", None) in changes
    assert ("channel", "added", None, "string") in changes
    assert evolution.spark_type("number,string") == "string" and evolution.spark_type("object") is None


def test_schema_evolution_keeps_every_row(spark, sf0001):
    out = runs.schema_evolution_merge(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/raw_records.parquet")
    assert out.count() == raw.count()
    assert dict(out.dtypes)["attrs_score"] == "string"


def test_accented_letters_fold_to_their_base_letter():
    assert len(identity.ACCENTED) == len(identity.PLAIN)
    without_base = {"ø": "o", "ł": "l", "ß": "s"}
    assert identity.PLAIN == "".join(without_base.get(c, unicodedata.normalize("NFD", c)[0]) for c in identity.ACCENTED)


def test_fuzzy_matching_keeps_different_people_apart(spark):
    # Made-up people who share a phone, a mailbox, a city, a postcode or the sound of a name, but are not one person.
    rows = [(1, "Robert", "Miller", "office@a.test", "555 111-2233", "Riverton", "12345"),
            (2, "Rupert", "Miller", "office@a.test", "555 111-2233", "Riverton", "12345"),
            (3, "Anna", "Miller", None, "555 111-2233", "Riverton", "12345"),
            (4, "Robert", "Mahler", "office@a.test", None, "Riverton", "12345"),
            (5, "R", "Miller", None, "(555) 111-2233", None, None),
            (6, "Robert", "Miller", "robert@b.test", None, "Riverton", "99999"),
            (7, None, "Miller", "office@a.test", "555 111-2233", "Riverton", "12345")]
    df = spark.createDataFrame(rows, "record_id long, first_name string, last_name string, email string, "
                                     "phone string, city string, postcode string")
    got = {r.record_id: r.match_group_id for r in identity.fuzzy_matches(df).collect()}
    assert got[1] != got[2] and got[3] == 3 and got[4] == 4 and got[6] == 6 and got[7] == 7


def test_fuzzy_matching_finds_alike_names_with_others_between(spark):
    # Made-up people with one phone; Annabel sorts between Anna and Anne.
    names = [("Anna", "Smith"), ("Annabel", "Smith"), ("Anne", "Smith"), ("Christopher", "Abernathy"), ("Cristofer", "Smith"),
             ("Cristopher", "Abernaty")]
    df = spark.createDataFrame([(i, *n, None, "555 111-2233", None) for i, n in enumerate(names)],
                               "record_id long, first_name string, last_name string, email string, phone string, postcode string")
    got = {r.record_id: r.match_group_id for r in identity.fuzzy_matches(df).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4, 5: 3}


def test_fuzzy_groups_hold_one_name(spark, sf001):
    records = spark.read.parquet(f"{sf001}/donor_records.parquet")
    groups = identity.fuzzy_matches(records).join(records, "record_id").groupBy("match_group_id").agg(
        F.max("group_size").alias("size"), F.count_distinct(F.soundex("last_name")).alias("sounds")).collect()
    assert max(g.size for g in groups) > 1 and max(g.sounds for g in groups) <= 2
