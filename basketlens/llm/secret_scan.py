"""Incremental secret scanning across all file versions, deduplicated by content.

Each distinct text is a *blob*, identified by its SHA-256. A ledger records which rule versions
each blob was scanned with and their findings. A scan processes only the missing (blob, rule
version) pairs, then joins the findings back to every path. Uses only built-in Spark functions.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm import spans
from basketlens.llm.corpus import columns_except, unique_column_name, text_or_empty
from basketlens.sources.files import Location
from basketlens.sources.scratch import materialize
from basketlens.sources.small_tables import create_literal_df


@dataclass(frozen=True)
class Rule:
    """A rule that reports leftmost non-overlapping ``pattern`` matches that also match ``confirm``.

    ``hint`` is a cheaper prefilter pattern that must occur in every match.
    """

    kind: str
    pattern: str
    confirm: str = ""
    hint: str | None = None

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]}"


# Credential assignments with values of 8+ characters, cloud access keys, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
        confirm=r"""^[^:=]*[:=] *+["']?+.{8}""",
        hint="[:=]",
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Published key and token formats, and credentials in headers and URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=r"\.eyJ"),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", hint="_"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", hint="://"),
)
RULES = BASE_RULES + FORMAT_RULES

_LEDGER_SCHEMA = """
    blob binary, rule_versions array<string>,
    findings array<struct<start: int, end: int, rule_version: string>>
"""


class ScanLedger:
    """An append-only Parquet table with one row per blob and scan. It stores no secret values.

    Each row is valid independently, so an interrupted or repeated scan cannot corrupt the ledger.
    """

    def __init__(self, folder: Location, rules: Sequence[Rule] = RULES):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._folder = folder
        self._rules = rules

    def entries(self) -> DataFrame:
        spark = self._folder.spark
        if not self._folder.exists():
            return create_literal_df(spark, [], _LEDGER_SCHEMA).limit(0)
        return spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder.uri)

    def scan(self, docs: DataFrame, output_col: str = "spans") -> DataFrame:
        """Update the ledger and add each row's spans, sorted by start offset and then by rule.

        The input needs ``text`` and may have any other columns, such as a path and a commit. An
        existing ``output_col`` is overwritten. Texts are scanned in full, with null treated as
        empty. Each input row, including duplicates, produces one row; empty input returns none.
        """
        self._record(docs)
        blob_col = unique_column_name(docs.withColumn(output_col, F.lit(None)), "blob")
        hashed = docs.withColumn(blob_col, _content_hash()).drop(output_col)
        joined = hashed.join(
            materialize(self._findings()).toDF(blob_col, output_col), blob_col, "left"
        )
        return joined.withColumn(output_col, F.coalesce(output_col, F.array())).drop(
            blob_col
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`scan` and replace each secret with a marker, keeping the same columns."""
        spans_col = unique_column_name(docs, "spans")
        redacted = spans.redact_spans(F.col("text"), F.col(spans_col))
        return self.scan(docs, spans_col).withColumn("text", redacted).drop(spans_col)

    def _record(self, docs: DataFrame) -> None:
        """Scan one path per blob with its pending rules and append the results to the ledger."""
        path_hash = F.xxhash64(F.struct(*columns_except(docs, "text")).cast("string"))
        texts = docs.select(
            _content_hash().alias("blob"), path_hash.alias("path"), "text"
        )
        blobs = texts.groupBy("blob").agg(F.min("path").alias("path"))
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_versions").alias("met"))
        )
        missing = F.array_except(
            self._versions(), F.coalesce(F.flatten("met"), F.array())
        )
        pending = blobs.join(scanned, "blob", "left").select(
            "blob", "path", missing.alias("due")
        )
        # Materialize so that a small pending set is broadcast and the texts are not shuffled.
        to_scan = texts.join(
            materialize(pending.filter("size(due) > 0")), ["blob", "path"]
        )
        findings = F.concat(*map(_scan_if_pending, self._rules)).alias("findings")
        entries = to_scan.select("blob", F.col("due").alias("rule_versions"), findings)
        entries.distinct().write.mode("append").parquet(self._folder.uri)

    def _findings(self) -> DataFrame:
        """Return the blobs that have findings under the current rule versions, with their spans."""
        findings = self.entries().select("blob", F.inline("findings"))
        rule_index = F.array_position(self._versions(), F.col("rule_version")).cast(
            "int"
        )
        current = findings.withColumn("rule", rule_index).filter("rule > 0")
        kinds = F.lit([rule.kind for rule in self._rules])
        ordered = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        labeled = F.transform(
            ordered, lambda f: spans.span(f, F.element_at(kinds, f["rule"]))
        )
        return current.groupBy("blob").agg(labeled.alias("spans"))

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _scan_if_pending(rule: Rule) -> Column:
    text = F.when(F.array_contains("due", rule.version), text_or_empty()).otherwise("")
    matches = spans.find_matches(text, rule.pattern, rule.hint)
    version = F.lit(rule.version).alias("rule_version")
    return F.transform(
        F.filter(matches, lambda match: match["value"].rlike(rule.confirm)),
        lambda match: F.struct(
            match["start"].alias("start"), match["end"].alias("end"), version
        ),
    )
