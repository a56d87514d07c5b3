"""Incremental secret scans over a ledger of text blobs.

Every version of a text is addressed by its SHA-256. The ledger records which
rule versions have read which blob and what they found, so a run scans only the
pairs of blob and rule version that it has not seen, once per distinct text, and
joins the findings back to every document that holds the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.joins import settled
from ledgerflow.llm.text import let
from ledgerflow.session import shared_scratch
from ledgerflow.sources.tables import read_table

LEDGER = "blob binary, rules array<string>, findings array<struct<start:int,rule:string,end:int>>"
FINDINGS = "array<struct<start:int,kind:int,end:int>>"
MASK = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose group ``value`` has ``least`` characters or more.

    Raise ``version`` with every change, so that blobs scanned under the old pattern are read again.
    """

    kind: str
    version: int
    pattern: str
    value: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, "AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, "[0-9a-f]{16,}"),
)
#: What stands between the lines of a key, as in quoted mail, comments and string literals.
_BREAK = r"""(?:[\s>#*"',]|\\[nrt])"""
#: A key from its header through the matching END line. Without one, through its attributes and base64 lines, of which
#: the last and a checksum after it may be short. Possessive repeats keep long texts off the matcher's stack.
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END \1-----"
    rf"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\r\n\\]*+)*+"
    rf"(?:(?:{_BREAK}*+[A-Za-z0-9+/]{{16,}}+=*+)++(?:{_BREAK}++(?:[A-Za-z0-9+/]++=++|=?[A-Za-z0-9+/]++(?=[ \t]*+(?:[\r\n\\\"']|\z)))){{0,2}}+)?+)"
)
RULES = (*BASE_RULES, Rule("private_key", 2, PRIVATE_KEY))


def _matches(text: Column, rule: Rule) -> Column:
    """Spans of one rule in code points, ends exclusive: gaps and matches alternate, so their lengths place them."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, 0), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, rule.value), F.length).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rule:string,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        span = F.struct(start.alias("start"), F.lit(rule.name).alias("rule"), (start + part["match"]).alias("end"))
        keep = part["value"] >= rule.least
        return F.struct(
            (start + F.coalesce(part["match"], F.lit(0))).alias("at"),
            F.when(keep, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])
    return F.when(F.rlike(text, pattern), found).otherwise(none)


def _unseen(docs: DataFrame, seen: DataFrame | None, rules: tuple[Rule, ...]) -> DataFrame:
    """Distinct blobs with the names of the rules that have not read them."""
    every = F.array(*[F.lit(r.name) for r in rules])
    if seen is None:
        pending = docs.withColumn("pending", every)
    else:
        done = seen.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
        pending = docs.join(done, "blob", "left").withColumn(
            "pending", F.array_except(every, F.coalesce("done", F.array().cast("array<string>")))
        )
    return pending.filter(F.size("pending") > 0).groupBy("blob").agg(F.first("body").alias("body"), F.first("pending").alias("pending"))


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add ``findings`` to every row: spans (start, kind, end) in order, kind being the rule's place in ``rules``.

    ``ledger`` is a folder on shared storage, created on first use and extended
    by every run. Null text is scanned as empty. Repeated rows and equal texts
    each get all findings. An existing column ``findings`` is replaced.
    """
    spark = docs.sparkSession
    addressed = docs.withColumn("findings_blob", F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    known = _read_ledger(spark, ledger)
    fresh = _unseen(
        addressed.select(F.col("findings_blob").alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("body")), known, rules
    )
    names = F.array(*[F.lit(r.name) for r in rules])
    nothing = F.array().cast(FINDINGS)
    per_rule = [F.when(F.array_contains("pending", r.name), _matches(F.col("body"), r)) for r in rules]
    fresh.select("blob", F.col("pending").alias("rules"), F.flatten(F.array_compact(F.array(*per_rule))).alias("findings")).write.mode("append").parquet(ledger)
    kind = lambda f: (F.array_position(names, f["rule"]) - 1).cast("int").alias("kind")
    current = (
        _read_ledger(spark, ledger)
        .select("blob", F.filter("findings", lambda f: F.array_contains(names, f["rule"])).alias("findings"))
        .filter(F.size("findings") > 0)
        .groupBy(F.col("blob").alias("findings_blob"))
        .agg(F.flatten(F.collect_list("findings")).alias("findings"))
        .withColumn("findings", F.transform("findings", lambda f: F.struct(f["start"].alias("start"), kind(f), f["end"].alias("end"))))
        .withColumn("findings", F.sort_array(F.array_distinct("findings")))
    )
    return (
        addressed.drop("findings")
        .join(settled(current), "findings_blob", "left")
        .withColumn("findings", F.coalesce("findings", nothing))
        .drop("findings_blob")
    )


def _read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    found = exists and len(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)) > 0
    return spark.read.schema(LEDGER).parquet(path) if found else None


def masked(text: Column, findings: Column) -> Column:
    """The text with every found span, or run of overlapping spans, replaced by ``MASK``."""

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        grown = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(MASK))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), grown.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(findings, start, cut, rest))


def mask_secrets(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its secrets replaced by ``MASK``, columns unchanged; n_chars follows the new text."""
    found = scan(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", F.col(text).alias("text")), ledger)
    rows = found.select("_row.*", masked(F.col("text"), F.col("findings")).alias("_masked"), (F.size("findings") > 0).alias("_changed"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_changed"), F.length("_masked").cast("bigint")).otherwise(F.col("n_chars")))
    return rows.withColumn(text, F.col("_masked")).select(*docs.columns)


def written(findings: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def scan_documents_job(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base findings, and all spans.

    Without ``ledger`` the run starts a new one in the shared checkpoint folder.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan(docs, ledger or f"{shared_scratch(spark, 'secret-ledger')}/blobs")
    of_kind = lambda k: F.size(F.filter("findings", lambda s: s["kind"] == k)).cast("bigint")
    base = F.filter("findings", lambda s: s["kind"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("findings")).alias("spans"),
    )
