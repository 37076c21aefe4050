"""Secrets in every version of every document, scanned once per distinct text.

Texts are addressed by their content, so equal texts, under whatever path or
in whatever version, are one blob. A ledger in the shared folder remembers
which rules each blob was scanned with. A scan looks only at pairs of blob and
rule that the ledger lacks, adds what it finds, and joins the findings back to
all paths. A rule is known by its definition: changing one scans all blobs
again for that rule alone.

Everything runs as column expressions. Spans are counted in code points, the end
exclusive. A null text counts as empty. Repeated rows are kept, each with its
findings, and so are rows with a null path.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.columns import let
from adlens.session import saved, scratch_path
from adlens.sources.store import read_if_present


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of a kind."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """What the ledger knows the rule by."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # Shorter runs can't hide a longer one, so only long ones need matching.
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Formats of common credentials that carry a mark of their own.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("service_token", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})"),
    Rule("url_password", r"://[^\s/?#@:\"'<>]++:[^\s/?#@\"'<>]++@"),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<start: bigint, rank: int, kind: string, end: bigint>>"
SCANNED_SCHEMA = "blob binary, rules array<string>"
FOUND_SCHEMA = "blob binary, rule string, kind string, start bigint, end bigint"


def blob_of(text: Column) -> Column:
    """The address of a text: a digest of its content."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def matches(text: Column, rule: Rule) -> Column:
    """Each match of a rule with the length of the text since the last one; null without any."""
    def between(pieces: Column) -> Column:
        whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        chosen = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
        return F.when(F.size(pieces) > 1, F.transform(
            F.arrays_zip(whole.alias("whole"), chosen.alias("chosen")),
            lambda found, i: F.struct(F.length(F.get(pieces, i)).alias("gap"),
                                      F.length(found["whole"]).alias("size"),
                                      (F.length(found["chosen"]) >= rule.least).alias("counts"))))

    return let(F.split(text, rule.pattern), between)


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The findings in ``blobs``: ``blob``, ``text`` and ``missing``, whose bits name the rules to apply.

    Places follow from running sums over the matches of a blob, so a text
    with very many matches costs no more than they need. A blob may be given
    more than once.
    """
    by_rule = F.array(*(F.struct(
        F.lit(rule.version).alias("rule"), F.lit(rule.kind).alias("kind"),
        F.when(F.col("missing").bitwiseAND(1 << i) != 0, matches(F.col("text"), rule)).alias("matches"))
        for i, rule in enumerate(rules)))
    # Texts end here: only the lengths of matches and of the text between them go on.
    found = (blobs.select("blob", F.inline(by_rule))
             .select("blob", "rule", "kind", F.posexplode("matches").alias("at", "match"))
             .select("blob", "rule", "kind", "at", "match.*")
             .dropDuplicates(["blob", "rule", "at"]))
    so_far = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return (found.withColumn("end", end).where("counts")
            .select("blob", "rule", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


class Ledger:
    """What was scanned and found so far, kept at ``root`` in the shared folder.

    Every scan adds one folder of findings and then one of scanned pairs. A scan
    that dies before the second leaves its pairs unscanned, and the next one
    finds the same again; findings are therefore read as a set. One scan at a
    time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.scanned_path = f"{root.rstrip('/')}/scanned"
        self.found_path = f"{root.rstrip('/')}/found"

    def scanned(self) -> DataFrame:
        """``blob`` and ``rules``, the versions of all rules it was scanned with."""
        known = read_if_present(self.spark, self.scanned_path, SCANNED_SCHEMA)
        if known is None:
            return self.spark.createDataFrame([], SCANNED_SCHEMA)
        return known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules"))

    def findings(self, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """``blob``, ``kind``, ``start`` and ``end`` of all secrets that ``rules`` found."""
        found = read_if_present(self.spark, self.found_path, FOUND_SCHEMA)
        if found is None:
            found = self.spark.createDataFrame([], FOUND_SCHEMA)
        return (found.where(F.col("rule").isin([rule.version for rule in rules])).drop("rule").distinct())

    def scan(self, versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Scan the texts of ``versions`` that are new, and return the ``blob`` of each row's ``path``.

        One row of each new blob is chosen by the narrow table of addresses, so
        texts that are known already are never moved when little is new.
        """
        texts = versions.select(F.col(path).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
        addressed = saved(texts.select("path", blob_of(F.col("text")).alias("blob")), "blob-addresses")
        unseen = sum((F.when(F.array_contains("rules", rule.version), 0).otherwise(1 << i)
                      for i, rule in enumerate(rules)), F.lit(0))
        new = saved(addressed.groupBy("blob").agg(F.min("path").alias("path"))
                    .join(self.scanned(), "blob", "left").select("blob", "path", unseen.alias("missing"))
                    .where("missing <> 0"), "new-blobs")
        chosen = new.select("missing", F.col("blob").alias("new"), F.col("path").alias("at"))
        blobs = (texts.withColumn("blob", blob_of(F.col("text")))
                 .join(chosen, (F.col("blob") == F.col("new")) & F.col("path").eqNullSafe(F.col("at")))
                 .select("blob", "text", "missing"))
        find_spans(blobs, rules).write.mode("append").parquet(self.found_path)
        scanned = F.array_compact(F.array(*(F.when(F.col("missing").bitwiseAND(1 << i) != 0, rule.version)
                                            for i, rule in enumerate(rules))))
        new.select("blob", scanned.alias("rules")).write.mode("append").parquet(self.scanned_path)
        return addressed


def findings_by_path(versions: DataFrame, path: str, root: str | None = None,
                     rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row's ``path`` with ``secrets``, its spans in order of start and rule.

    ``root`` is the folder of a ledger that earlier scans may have filled.
    """
    ledger = Ledger(versions.sparkSession, root or scratch_path(versions.sparkSession, "secret-ledger"))
    addressed = ledger.scan(versions, path, rules)
    rank = reduce(lambda otherwise, i: F.when(F.col("kind") == rules[i].kind, i).otherwise(otherwise),
                  range(len(rules)), F.lit(len(rules)))
    # Findings are gathered per blob, whose text bounds them, before they meet its many paths.
    spans = saved(ledger.findings(rules).groupBy("blob")
                  .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end")))
                       .alias("secrets")), "secrets-by-blob")
    return (addressed.join(spans, "blob", "left")
            .select(F.col("path").alias(path), F.coalesce("secrets", F.array().cast(SPANS)).alias("secrets")))


def span_report(versions: DataFrame, path: str, root: str | None = None) -> DataFrame:
    """Count the base kinds of each text and list its spans as ``kind:start:end``.

    ``base_sha256`` is the digest of the list of base spans alone.
    """
    base = [rule.kind for rule in BASE_RULES]

    def listing(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    return findings_by_path(versions, path, root).select(
        path, *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listing(of(base)), 256).alias("base_sha256"), listing(F.col("secrets")).alias("spans"))
