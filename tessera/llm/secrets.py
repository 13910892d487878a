"""Credentials in texts, including those that only show together.

Some parts are secrets by themselves: assignments to a password or key,
access identifiers and long hexadecimal numbers.  Others are weak: a bare
40-character key or an endpoint means little alone.  Weak parts are reported
where their complement stands near: a key beside an access identifier, an
endpoint beside an access identifier and a key or assignment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.store import stored
from tessera.plans.tables import table

# Kind, pattern, and fewest characters of its last group (0: the whole match); kinds are listed in the order of their spans.
BASE_PARTS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
WEAK_PARTS = [
    ("key", r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 40),
    ("endpoint", r"""https?://[^\x00-\x20"'<>]+""", 0, 1),
]
PARTS = BASE_PARTS + WEAK_PARTS
# Characters between parts that belong together.
SCOPE = 300


def _lengths(text: str, pattern: str, group: int) -> Column:
    """For each match: characters since the last one, of the match, and of its ``group``."""
    lengths = lambda values: F.transform(values, F.length)
    return F.when(F.col(text).rlike(pattern), F.arrays_zip(
        lengths(F.split(text, pattern)).alias("gap"), lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("value")))


def near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """Keep the ``parts (digest, start)`` that have one of ``others`` within ``scope`` characters.

    Positions meet in cells as wide as the scope.  Of each cell only the
    outermost positions matter to its neighbours, so a text with very many
    parts gives a few rows per cell and never all pairs.
    """
    cell = lambda at: F.floor(at / scope)
    edges = others.groupBy("digest", cell(F.col("start")).alias("cell")).agg(F.min("start").alias("low"), F.max("start").alias("high"))
    offers = edges.select("digest", "low", "high", F.explode(F.array(F.col("cell") - 1, "cell", F.col("cell") + 1)).alias("cell"))
    return parts.withColumn("cell", cell(F.col("start"))).join(offers, ["digest", "cell"]).where(
        (F.col("low") <= F.col("start") + scope) & (F.col("high") >= F.col("start") - scope)).select(*parts.columns).distinct()


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans of credentials in ``docs (doc_id, text)``.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    ``(start, rank, end, kind)`` in order, with positions in characters and
    exclusive ends.  Equal texts are linked once.  Null and empty texts have
    no spans; rows keep a null ``doc_id``.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = stored(rows.select("doc_id", F.sha2("text", 256).alias("digest"), *(
        _lengths("text", pattern, group).alias(kind) for kind, pattern, group, _ in PARTS)), "parts")

    def spans(rank: int) -> DataFrame:
        kind, _, _, least = PARTS[rank]
        each = (matched.where(F.col(kind).isNotNull()).select("digest", kind).dropDuplicates(["digest"])
                .select("digest", F.posexplode(kind).alias("i", "part")).select("digest", "i", "part.*").where("size is not null"))
        end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("digest").orderBy("i"))
        return each.withColumn("end", end).where(F.col("value") >= least).select(
            "digest", (F.col("end") - F.col("size")).alias("start"), F.lit(rank).alias("rank"), "end", F.lit(kind).alias("kind"))

    found = stored(reduce(DataFrame.unionAll, map(spans, range(len(PARTS)))), "spans")
    of = lambda *kinds: found.where(F.col("kind").isin(*kinds))
    keys = near(of("key"), of("access"), scope)
    endpoints = near(near(of("endpoint"), of("access"), scope), keys.unionAll(of("assign")), scope)
    linked = reduce(DataFrame.unionAll, (of(*(p[0] for p in BASE_PARTS)), keys, endpoints))
    by_text = stored(linked.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("spans")), "by-text")
    none = F.array().cast(by_text.schema["spans"].dataType)
    return matched.select("doc_id", "digest").join(by_text, "digest", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``; endpoints stay, as they name no secret.

    Other columns are kept.  Only texts that may hold a credential are
    searched and joined with their spans, so all others pass without a shuffle.
    """
    may_hold = F.coalesce(reduce(Column.__or__, (F.col("text").rlike(pattern) for kind, pattern, _, _ in PARTS if kind != "endpoint")), F.lit(False))
    keyed = docs.where(may_hold).withColumn("_text_key", F.sha2("text", 256))
    found = find_secrets(keyed.select(F.col("_text_key").alias("doc_id"), "text"), scope).dropDuplicates(["doc_id"])
    spans = found.select(F.col("doc_id").alias("_text_key"), F.filter("spans", lambda s: s["kind"] != "endpoint").alias("_spans")).where("size(_spans) > 0")
    spans = stored(spans, "secret-texts")
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    step = lambda state, s: F.when(s["start"] < state["at"], F.struct(
        state["done"].alias("done"), F.greatest(state["at"], s["end"]).alias("at"))).otherwise(F.struct(
            F.concat(state["done"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int")), F.lit(mark)).alias("done"), s["end"].alias("at")))
    clean = F.aggregate("_spans", start, step, lambda state: F.concat(state["done"], F.substring(
        F.col("text"), (state["at"] + 1).cast("int"), F.length("text"))))
    joined = keyed.join(spans, "_text_key", "left")
    redacted = joined.select(*(F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean).alias("text") if c == "text" else F.col(c) for c in docs.columns))
    return docs.where(~may_hold).unionByName(redacted)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of credentials of each kind in every document, and where they stand."""
    found = find_secrets(table(spark, data_dir, "documents"))
    base = [p[0] for p in BASE_PARTS]
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base), F.sha2(told(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))
