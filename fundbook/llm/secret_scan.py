"""Secret scans over every version of every file, without scanning twice.

Texts are content-addressed: equal texts are one blob, however many paths
or versions hold it.  A ledger in a shared folder records each (blob, rule
version) pair that was scanned, with what was found.  A run scans only the
pairs that the ledger lacks, adds them to it, and joins the findings back
to all paths.  A rule's version is a digest of its definition, so a changed
rule is scanned anew and the others are not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbook.llm.expressions import find_spans, spans_text
from fundbook.sources.storage import run_dir

FINDINGS = "array<struct<start:int,end:int>>"
LEDGER = f"blob binary, rule string, found {FINDINGS}"


@dataclass(frozen=True)
class SecretRule:
    """``value`` must match the found text, if given."""

    kind: str
    pattern: str
    value: str | None = None

    @property
    def version(self) -> str:
        said = "\n".join([self.kind, self.pattern, self.value or ""])
        return f"{self.kind}:{hashlib.sha256(said.encode()).hexdigest()[:12]}"


#: The first three are the base kinds; the others add well-known key formats.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:pass(?:word|wd)|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
        r"""(?is)^[a-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}+"),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
    SecretRule("platform_key", r"(?:gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{20,}+|sk_live_[A-Za-z0-9]{20,}+)"),
)


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _scan(rule: SecretRule) -> Column:
    hits = find_spans(F.col("text"), rule.pattern, rule.kind)
    if rule.value:
        hits = F.filter(hits, lambda h: h["text"].rlike(rule.value))
    return F.transform(hits, lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end")))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All scanned pairs; an absent folder is an empty ledger."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_new_blobs(
    texts: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Scan what the ledger lacks, append it there, and return the ledger.

    ``texts`` has a ``text`` column.  One row per new blob crosses the
    network, reduced before the shuffle, so thousands of copies of a text
    cost no more than one.  A run that fails leaves its pairs unrecorded,
    and the next run scans them.
    """
    spark = texts.sparkSession
    wanted = F.array(*[F.lit(r.version) for r in rules])
    seen = read_ledger(spark, ledger_dir).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    blobs = texts.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    due = blobs.join(seen, "blob", "left").withColumn(
        "due", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    )
    pairs = F.array(
        *[
            F.when(
                F.array_contains("due", r.version),
                F.struct(F.lit(r.version).alias("rule"), _scan(r).alias("found")),
            )
            for r in rules
        ]
    )
    scanned = due.where(F.size("due") > 0).select("blob", F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
    scanned.select("blob", "p.rule", "p.found").write.mode("append").parquet(ledger_dir)
    return read_ledger(spark, ledger_dir)


def find_secrets(
    docs: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Add ``secrets``, the spans (kind, start, end) found in each row's text,
    ordered by start, then by the order of the rules.  Only columns that the
    caller goes on to use cross the join.

    Null and empty texts have none.  Every row comes back, repeated rows and
    copies included; a column named ``secrets`` is replaced.
    """
    ledger = scan_new_blobs(docs, ledger_dir, rules)
    place = {r.version: i for i, r in enumerate(rules)}
    current = ledger.where(F.col("rule").isin(*place) & (F.size("found") > 0))
    order = F.coalesce(*[F.when(F.col("rule") == v, F.lit(i)) for v, i in place.items()])
    span = F.transform("found", lambda s: F.struct(s["start"].alias("start"), F.col("place"), s["end"].alias("end")))
    # A pair that two runs recorded at the same time counts once.
    found = (
        current.withColumn("place", order)
        .groupBy("blob")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list(span)))).alias("spans"))
    )
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    named = F.transform(
        F.coalesce("spans", F.array().cast("array<struct<start:int,place:int,end:int>>")),
        lambda s: F.struct(F.get(kinds, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    rows = docs.drop("secrets").withColumn("_blob", blob_id(F.col("text")))
    joined = rows.join(found.withColumnRenamed("blob", "_found"), F.col("_blob") == F.col("_found"), "left")
    return joined.withColumn("secrets", named).drop("_blob", "_found", "spans")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the base kinds, and
    all spans.  The ledger starts empty in this run's folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, run_dir(spark, "secret_ledger"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )
