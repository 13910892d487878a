"""Allow and block rules for URLs by host and path.

Each URL is expanded into the expressions that a rule fitting it can have:
a suffix of its host, in whole labels, with a leading part of its path, in
whole directories.  Expressions meet the rules on a short prefix of their
digest; full digest and path are then compared, and the longest rule wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.plans.tables import table

# Verdict, host and path of each rule.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _expression(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every row of ``pages (page_id, url)`` by ``rules (verdict, host, path)``.

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's.  The rule with the longest host and path wins; of equal rules,
    ``block``.  Returns ``page_id``, ``host``, ``path``, ``rule`` (host and
    path of the winner, or null) and ``verdict`` (``otherwise`` without a
    rule).  A null URL or one without ``://`` has an empty host and path.
    """
    rules = (rules.select("verdict", F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("rule_host"),
                          F.coalesce("path", F.lit("")).alias("rule_path"))
             .where("verdict is not null and rule_host != ''")
             .withColumn("digest", _expression(F.col("rule_host"), F.regexp_replace("rule_path", "[^/]*$", "")))
             .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    # No expression deeper than the deepest rule can match.
    labels, folders = rules.agg(F.max(F.size(F.split("rule_host", "\\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # The verdict depends on host and path alone, so a URL that very many pages share is judged once.
    expanded = (rows.select("host", "path").where("host != ''").distinct()
                .withColumn("suffix", F.explode(F.transform(F.sequence(F.lit(1), F.lit(labels or 1)), lambda k: F.when(
                    k <= F.size(F.split("host", "\\.")), F.call_function("substring_index", F.col("host"), F.lit("."), -k))))).where("suffix is not null")
                .withColumn("folder", F.explode(F.transform(F.sequence(F.lit(0), F.lit(folders or 0)), lambda k: F.when(k == 0, "").when(
                    k < F.size(F.split("path", "/")), F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), k), F.lit("/")))))).where("folder is not null")
                .withColumn("full", _expression(F.col("suffix"), F.col("folder")))
                .withColumn("short", F.substring("full", 1, PREFIX_DIGITS)))
    order = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("verdict") == "block",
                     F.concat("rule_host", "rule_path").alias("rule"), F.col("verdict").alias("verdict"))
    best = (expanded.join(rules, "short").where((F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path").agg(F.max(order).alias("best")).select("host", "path", "best.rule", "best.verdict"))
    return rows.join(stored(best, "verdicts"), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the rule that decides on its URL."""
    return judge_urls(table(spark, data_dir, "pages"), spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string"))


PAGE_VERDICTS_SQL = r"""
WITH split AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages),
rules(verdict, rule_host, rule_path) AS (VALUES
  ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
  ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
fits AS (
  SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
  FROM split LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path))
SELECT page_id, host, path, arg_max(rule, coalesce(length(rule), 0)) AS rule,
       coalesce(arg_max(verdict, coalesce(length(rule), 0)), 'allow') AS verdict
FROM fits GROUP BY page_id, host, path
"""
