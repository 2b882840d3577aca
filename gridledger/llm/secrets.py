"""Incremental secret scanning over the full history of a set of files, backed by a scan ledger.

Each file version is a blob, content-addressed by the SHA-256 of its text. The ledger records which rule
versions have scanned each blob and the match offsets, but never the secrets themselves. A run scans only
the (blob, rule version) pairs missing from the ledger, so unchanged files, copies and reverted edits are
only hashed, and adding or editing a rule does not rerun the others. Only Spark built-in functions are used.

Null text is treated as empty and has no findings. Texts are scanned in full. Every input row, including
duplicates and regardless of its other columns, is returned once with the findings for its blob.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import spans
from gridledger.llm.frames import null_to_empty, unique_column_name
from gridledger.operators.joins import attach
from gridledger.sources.files import Location
from gridledger.sources.scratch import materialize
from gridledger.sources.snapshots import read_parts

LEDGER_SCHEMA = "blob_id binary, rule_versions array<string>, findings array<struct<rule_version string, start int, end int>>"


@dataclass(frozen=True)
class Rule:
    """Reports each match of `pattern` whose group `secret_group` has at least `min_length` characters."""

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition. Any edit changes it, so stale findings are never reused."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
        r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}+=*+"),
    Rule("url_login", r"://[^\s/:@]++:([^\s/@]++)@", 1, 4),
)


def scan_history(
    versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    output: str = "secrets",
) -> DataFrame:
    """Set the `output` column to the (kind, start, end) spans of the secrets in `text`, ordered by start and rule.

    Reads and appends to the ledger in `ledger_dir`, or uses a temporary ledger if no directory is given.
    Entries are self-contained and duplicates are tolerated, so an interrupted run is safe to retry.
    """
    spark = versions.sparkSession
    if ledger_dir is None:
        ledger = materialize(scan_unseen(versions, read_ledger(spark, None), rules))
    else:
        scan_unseen(versions, read_ledger(spark, ledger_dir), rules).write.parquet(
            ledger_dir, mode="append"
        )
        ledger = read_ledger(spark, ledger_dir)
    return with_findings(versions, ledger, rules, output)


def redact_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Replace every secret in `text` with `[SECRET]`. Rows with null text or no secrets are returned unchanged."""
    findings_col = unique_column_name(docs, "secrets")
    redacted = spans.mask(
        F.col("text"), F.col(findings_col), lambda _: F.lit("[SECRET]")
    )
    return (
        scan_history(docs, ledger_dir, rules, findings_col)
        .withColumn("text", redacted)
        .drop(findings_col)
    )


def read_ledger(spark: SparkSession, ledger_dir: str | None) -> DataFrame:
    """Read the ledger, returning an empty DataFrame if `ledger_dir` is None or does not exist yet."""
    exists = ledger_dir is not None and Location(spark, ledger_dir).exists()
    return read_parts(spark, LEDGER_SCHEMA, [ledger_dir] if exists else [])


def scan_unseen(
    versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Scan each blob with the `rules` not yet recorded for it in `ledger`, returning one entry per scanned blob.

    Pending work is computed from blob IDs alone and materialized, so Spark knows its size. If it is small,
    Spark filters the texts while reading them, and previously scanned texts are never shuffled.
    """
    blobs = versions.select(
        _blob_id().alias("blob_id"), null_to_empty("text").alias("text")
    )
    pending = materialize(_find_pending_rules(blobs.select("blob_id"), ledger, rules))
    blobs_to_scan = blobs.dropDuplicates(["blob_id"]).join(
        pending.select("blob_id"), "blob_id", "left_semi"
    )
    scan_exprs = (
        F.when(F.array_contains("rule_versions", rule.version), _apply_rule(rule))
        for rule in rules
    )
    findings = F.flatten(F.array_compact(F.array(*scan_exprs)))
    return blobs_to_scan.join(pending, "blob_id").select(
        "blob_id", "rule_versions", findings.alias("findings")
    )


def with_findings(
    versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule], output: str
) -> DataFrame:
    """Join the ledger's findings for the current `rules` to `versions` on blob ID.

    Blobs with findings are materialized first. If there are few, Spark broadcasts them and avoids shuffling the texts.
    """
    blob_id_col = unique_column_name(versions, "blob_id")
    findings_col = unique_column_name(versions, "blob_findings")
    rule_versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])

    def resolve_rule_number(finding: Column) -> Column:
        rule_no = F.array_position(rule_versions, finding.rule_version).cast("int")
        return F.struct(
            finding.start.alias("start"),
            rule_no.alias("rule_no"),
            finding.end.alias("end"),
        )

    def resolve_kind(finding: Column) -> Column:
        kind = F.element_at(kinds, finding.rule_no)
        return F.struct(
            kind.alias("kind"), finding.start.alias("start"), finding.end.alias("end")
        )

    current_findings = F.filter(
        F.transform("findings", resolve_rule_number),
        lambda finding: finding.rule_no > 0,
    )
    findings_by_blob = (
        ledger.filter(F.size("findings") > 0)
        .groupBy(F.col("blob_id").alias(blob_id_col))
        .agg(
            F.transform(
                spans.bind(
                    F.sort_array(F.flatten(F.collect_set(current_findings))),
                    _deduplicate_sorted,
                ),
                resolve_kind,
            ).alias(findings_col)
        )
    )
    joined = attach(
        versions.withColumn(blob_id_col, _blob_id()),
        materialize(findings_by_blob),
        [blob_id_col],
        "left",
    )
    return joined.withColumn(output, F.coalesce(findings_col, F.array())).drop(
        blob_id_col, findings_col
    )


def _blob_id() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _find_pending_rules(
    blob_ids: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that still need scanning, each with its pending `rule_versions`."""
    scanned = ledger.groupBy("blob_id").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    missing_versions = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    pending_by_blob = (
        blob_ids.distinct()
        .join(scanned, "blob_id", "left")
        .select("blob_id", missing_versions.alias("rule_versions"))
    )
    return pending_by_blob.filter(F.size("rule_versions") > 0)


def _apply_rule(rule: Rule) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = (
            F.regexp_extract(match.value, rule.pattern, rule.secret_group)
            if rule.secret_group
            else match.value
        )
        return F.length(secret) >= rule.min_length

    def to_finding(match: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            match.start.alias("start"),
            match.end.alias("end"),
        )

    return F.transform(
        F.filter(spans.matches(F.col("text"), rule.pattern), meets_min_length),
        to_finding,
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    """Remove duplicates from a sorted array. Avoids `array_distinct`, which compares all pairs of structs."""
    return F.filter(
        ordered, lambda item, index: ~item.eqNullSafe(F.get(ordered, index - 1))
    )
