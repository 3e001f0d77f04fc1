"""Identity resolution: connected components of records that share contact keys.

Records and keys form a bipartite graph (record — e-mail key, record —
phone key). Components are found by min-label propagation over that graph:
each round gives every key the smallest label among its records, then
every record the smallest label among its keys, and finally every record
the label of its label (pointer jumping), so long chains collapse in a
logarithmic number of rounds. No record pairs are ever materialized, so a
key shared by many records costs one row per record, not one per pair.
Each round's labels are checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.functions.columns import email_key, q
from medallion.session import shared_dir


def contact_keys(records: DataFrame, max_email_records: int = 50) -> DataFrame:
    """(record_id, key) links: normalized e-mails and the last ten digits of phones.

    E-mail keys held by more than ``max_email_records`` records (shared
    mailboxes) link nothing. Phones with fewer than ten digits link nothing.
    """
    emails = (records.select(q("record_id"), F.concat(F.lit("e:"), email_key(q("email"))).alias("key"))
              .where(F.col("key").isNotNull()))
    shared = (emails.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > max_email_records).select("key"))
    emails = emails.join(shared, "key", "left_anti")
    digits = F.regexp_replace(q("phone"), "[^0-9]", "")
    phones = (records.select(q("record_id"),
                             F.when(F.length(digits) >= 10, F.concat(F.lit("p:"), F.substring(digits, -10, 10)))
                             .alias("key"))
              .where(F.col("key").isNotNull()))
    return emails.unionByName(phones).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "record_id") -> DataFrame:
    """Component (smallest node id) of every node; ``links`` holds (node, key) pairs.

    Runs until a round changes no label, so components of any length end whole; each round is one small count.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    labels = nodes.select(F.col(node).alias("n")).distinct().withColumn("label", F.col("n"))
    edges = links.select(F.col(node).alias("n"), "key")
    while True:
        key_label = edges.join(labels, "n").groupBy("key").agg(F.min("label").alias("kl"))
        reached = edges.join(key_label, "key").groupBy("n").agg(F.min("kl").alias("best"))
        stepped = (labels.join(reached, "n", "left")
                   .select("n", F.col("label").alias("_old"),
                           F.least("label", F.coalesce("best", "label")).alias("label")))
        # Pointer jumping: a label is a node of the same component, so its own label is too.
        hop = stepped.select(F.col("n").alias("_via"), F.col("label").alias("_hop"))
        updated = (stepped.join(hop, stepped["label"] == hop["_via"], "left")
                   .select("n", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"))
        updated = updated.withColumn("_moved", F.col("label") < F.col("_old")).drop("_old")
        updated = updated.checkpoint(eager=True)
        moved = not updated.where(F.col("_moved")).isEmpty()
        labels = updated.select("n", "label")
        if not moved:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component_id"))


def identity_groups(records: DataFrame, max_email_records: int = 50) -> DataFrame:
    """Per record: its component (smallest record id) and the component's size."""
    components = connected_components(records.select("record_id"), contact_keys(records, max_email_records))
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return components.join(sizes, "component_id").select("record_id", "component_id", "component_size")


# Accented letters and the plain letters they fold to before phonetic coding.
ACCENTED = "áàâäãåāçćčéèêëēíìîïīñńóòôöõøōśšúùûüūýÿźžłß"
PLAIN = "aaaaaaaccceeeeeiiiiinnooooooossuuuuuyyzzls"


def _fold(text):
    return F.translate(F.lower(F.trim(text)), ACCENTED, PLAIN)


def fuzzy_keys(records: DataFrame) -> DataFrame:
    """(record_id, key, first, last): places where records of one person should meet, and the folded names.

    The keys are the whole e-mail address, the last seven phone digits, and the surname's sound with the postcode. Sharing
    one is no proof: families share phones, offices share mailboxes, and names can sound alike.
    """
    first, last = _fold(q("first_name")), _fold(q("last_name"))
    postcode = F.upper(F.regexp_replace(q("postcode"), r"\s", ""))
    digits = F.regexp_replace(q("phone"), "[^0-9]", "")
    keys = F.array(
        F.concat(F.lit("mail|"), email_key(q("email"))),
        F.when(F.length(digits) >= 7, F.concat(F.lit("phone|"), F.substring(digits, -7, 7))),
        F.when(postcode != "", F.concat_ws("|", F.lit("post"), F.soundex(last), postcode)),
    )
    named = records.where((first != "") & (last != ""))
    return named.select(q("record_id"), first.alias("first"), last.alias("last"),
                        F.explode(F.array_compact(keys)).alias("key")).distinct()


def _alike(a: Column, b: Column) -> Column:
    """Equal but for one typo, or two in a longer name."""
    shorter, longer = F.least(F.length(a), F.length(b)), F.greatest(F.length(a), F.length(b))
    return F.levenshtein(a, b) <= F.when(shorter >= 8, 2).when(longer <= 3, 0).otherwise(1)


def _one_letter_removed(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _alike_names(names: DataFrame, column: str) -> DataFrame:
    """(key, column, other): every pair of alike values of one key, in both directions, and each value with itself.

    Values that differ by at most n typos become equal when up to n letters are removed from each, so only values that
    share such a remainder are compared.
    """
    value = F.col(column)
    once = _one_letter_removed(value)
    remainders = (F.when(F.length(value) >= 8, F.concat(F.array(value), once, F.flatten(F.transform(once, _one_letter_removed))))
                  .when(F.length(value) > 3, F.concat(F.array(value), once)).otherwise(F.array(value)))
    left = names.select("key", column).distinct().select("key", column, F.explode(F.array_distinct(remainders)).alias("_rest"))
    right = left.withColumnRenamed(column, "other")
    return left.join(right, ["key", "_rest"]).where(_alike(value, F.col("other"))).select("key", column, "other").distinct()


def _name_links(keys: DataFrame) -> DataFrame:
    """(record_id, key) links between all records of a key whose names agree.

    An abbreviated first name that fits several people of a key joins the first of them, so that it does not make them one.
    """
    names = keys.groupBy("key", "first", "last").agg(F.min("record_id").alias("record_id"))
    several = names.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    names = names.join(several, "key", "left_semi").checkpoint()
    firsts = _alike_names(names, "first").withColumnRenamed("other", "first_2")
    lasts = _alike_names(names, "last").withColumnRenamed("other", "last_2")
    others = names.select("key", F.col("first").alias("first_2"), F.col("last").alias("last_2"), F.col("record_id").alias("with"))
    typos = (names.join(lasts, ["key", "last"]).join(firsts, ["key", "first"]).join(others, ["key", "first_2", "last_2"])
             .where(F.col("record_id") < F.col("with")).select("record_id", "with"))
    initial = F.left("first_2", F.lit(1)).alias("first")
    full = (others.where(F.length("first_2") > 1).groupBy("key", "last_2", initial)
            .agg(F.min(F.struct("first_2", "with")).alias("full")))
    abbreviated = (names.where(F.length("first") == 1).join(lasts, ["key", "last"]).join(full, ["key", "last_2", "first"])
                   .groupBy("key", "first", "last", "record_id")
                   .agg(F.min(F.struct(F.col("last") != F.col("last_2"), "full")).alias("best"))
                   .select("record_id", F.col("best.full.with").alias("with")))
    pairs = typos.unionByName(abbreviated).distinct()
    pair = F.concat_ws("|", F.lit("pair"), "record_id", "with")
    same = keys.select("record_id", F.concat_ws("|", F.lit("name"), "key", "first", "last").alias("key"))
    return same.unionByName(pairs.select(F.explode(F.array("record_id", "with")).alias("record_id"), pair.alias("key")))


def fuzzy_matches(records: DataFrame) -> DataFrame:
    """Per record: its match group (smallest record id) and the group's size.

    Two records are linked if they share a contact detail or a postcode and both their names agree but for typos or an
    abbreviated first name. Groups are the connected components. Records without a first or last name stay alone.
    """
    shared_dir(records.sparkSession)
    links = _name_links(fuzzy_keys(records).checkpoint()).checkpoint()
    groups = connected_components(records.select("record_id"), links)
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return (groups.join(sizes, "component_id")
            .select("record_id", F.col("component_id").alias("match_group_id"), "group_size"))
