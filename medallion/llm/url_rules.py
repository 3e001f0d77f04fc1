"""Allow and block rules for web addresses, matched by a sorted range sweep.

A rule names a host and the start of a path, like ``example.com/en/``; it holds for the host and all its subdomains, and
the longest matching rule decides. Written with its host labels reversed (``com.example/en/``), a rule is a prefix, so it
covers one interval of the sorted keys. Each address is looked up once for its host and once for each parent
domain. Addresses and rules are sorted together by range partitioning; every rule carries the stack of rules that
enclose it, so the last rule before an address tells which rules are active there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.session import read_table, shared_dir

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (small letters) and path of an address; both are empty if it is NULL or has no ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, _CAPITALS, _SMALL), F.lit("")), F.coalesce(path, F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _nested_rules(rules: DataFrame) -> DataFrame:
    """Each distinct rule's key and the stack of rules whose keys it starts with, outermost first."""
    keyed = (rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
             .select(F.concat(_reversed_host(F.translate("host", _CAPITALS, _SMALL)), F.lit("/"), "path").alias("key"),
                     F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("said"))
             .groupBy("key").agg(F.max("said").alias("said")))
    starts = keyed.select("key", F.explode(F.expr("sequence(instr(key, '/'), length(key))")).alias("n"))
    outer = keyed.select(F.col("key").alias("prefix"), "said")
    return (starts.withColumn("prefix", F.expr("left(key, n)")).join(outer, "prefix").groupBy("key")
            .agg(F.array_sort(F.collect_list(F.struct(F.length("prefix").alias("size"), "prefix", "said"))).alias("stack")))


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Apply ``rules`` (``host``, ``path``, ``verdict``) to the distinct addresses in column ``url``.

    Returns ``url``, ``host``, ``path``, ``rule`` (host and path of the longest fitting rule, or NULL) and
    ``verdict`` (the rule's, or ``otherwise``). Of fitting rules on several domains, the longest text wins. If a rule is
    given twice with different verdicts, the greater verdict in text order holds. Rules with a NULL in any
    column are ignored. NULL addresses have an empty host and path, which no rule fits.
    """
    shared_dir(urls.sparkSession)
    host, path = url_parts(F.col("url"))
    parts = urls.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    domains = F.expr("transform(sequence(1, size(labels)), n -> slice(labels, 1, n))")
    points = (parts.where("host != ''").withColumn("labels", F.reverse(F.split("host", r"\.")))
              .select("url", "path", F.explode(domains).alias("domain"))
              .select(F.concat(F.array_join("domain", "."), F.lit("/"), "path").alias("key"), "url"))
    intervals = _nested_rules(rules).select("key", F.lit(None).cast("string").alias("url"), "stack")
    events = points.withColumn("stack", F.lit(None).cast(intervals.schema["stack"].dataType)).unionByName(intervals)
    # A range of keys is one slice; the address is part of the order, so a key shared by many addresses can be cut.
    # The checkpoint fixes the slices, which both reads below must agree on.
    order = [F.col("key"), F.col("url").asc_nulls_first()]
    slices = events.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).checkpoint()

    last = F.max(F.when(F.col("stack").isNotNull(), F.struct("key", "stack"))).alias("last")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (slices.groupBy("slice").agg(last)
               .select("slice", F.last("last.stack", ignorenulls=True).over(before).alias("carried")))
    sweep = Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = (slices.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("url IS NOT NULL")
              .join(carried, "slice").withColumn("stack", F.coalesce("stack", "carried")))
    fitting = F.expr("try_element_at(filter(stack, r -> startswith(key, r.prefix)), -1)")
    best = (active.select("url", fitting.alias("fit")).where("fit IS NOT NULL")
            .groupBy("url").agg(F.max(F.struct(F.length("fit.said.rule"), F.col("fit.said").alias("said"))).alias("best")))
    return (parts.join(best, parts["url"].eqNullSafe(best["url"]), "left")
            .select(parts["url"], "host", "path", F.col("best.said.rule").alias("rule"),
                    F.coalesce("best.said.verdict", F.lit(otherwise)).alias("verdict")))


#: The crawl's rules: host, start of the path, verdict.
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawl rule decides each page's address."""
    pages = read_table(spark, root, "pages").select("page_id", F.col("url").alias("address"))
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    judged = judge_urls(pages.select(F.col("address").alias("url")), rules)
    return (pages.join(judged, F.col("address").eqNullSafe(F.col("url")), "left")
            .select("page_id", "host", "path", "rule", "verdict"))


PAGE_URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
rest AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
parts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rest),
fits AS (
    SELECT page_id, arg_max(struct_pack(r := rules.host || rules.path, v := verdict),
                            length(rules.host || rules.path)) AS best
    FROM parts JOIN rules ON (parts.host = rules.host OR ends_with(parts.host, '.' || rules.host))
                         AND starts_with(parts.path, rules.path)
    GROUP BY page_id)
SELECT page_id, host, path, best.r AS rule, coalesce(best.v, 'allow') AS verdict
FROM parts LEFT JOIN fits USING (page_id)
"""
