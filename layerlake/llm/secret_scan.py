"""Incremental secret scanning, backed by a cache of scan results.

Every version of every path is content-addressed by SHA-256. The cache records which rule versions
have scanned which blobs and the match offsets, never the secrets themselves. A scan runs only the
uncached (blob, rule version) pairs and joins the findings back to all paths.

Uses only built-in Spark functions.
"""

import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from hashlib import sha256
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    flatten,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from layerlake.llm.documents import null_to_empty
from layerlake.operators.joins import null_safe_join
from layerlake.schemas import schema_of
from layerlake.session import create_local_df
from layerlake.sources import files
from layerlake.workspace import materialize, materialize_and_count

_FINDINGS_TYPE = ArrayType(
    schema_of(rule=StringType(), start=LongType(), end=LongType())
)
_ENTRY_SCHEMA = schema_of(
    blob=BinaryType(), rules=ArrayType(StringType()), findings=_FINDINGS_TYPE
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that detects one `kind` of secret. Matches are leftmost, non-empty and non-overlapping.

    The secret is the capture `group`, which must end the match and have at least `min_length` characters.
    A finding spans the secret, or the entire match if `whole_match` is set.
    If `keywords` are given, texts that contain none of them are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keywords: tuple[str, ...] = ()
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return f"{self.kind}@{sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8, whole_match=True),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", keywords=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
        r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        keywords=("PRIVATE KEY-----",),
    ),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+",
        keywords=(".eyJ",),
    ),
    SecretRule(
        "service_token",
        r"\b(?:gh[opsu]_|sk_live_|xox[abp]-)[A-Za-z0-9-]{20,}+",
        keywords=("_", "xox"),
    ),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, keywords=("://",)
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


@dataclass(frozen=True)
class BlobScanCache:
    """Append-only cache of scan results in `root/entry=<id>/` partitions. Incomplete entries are ignored."""

    spark: SparkSession
    root: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    def scan(
        self, df: DataFrame, keys: Sequence[str], text_col: str = "text"
    ) -> DataFrame:
        """Update the cache and return the `keys` and `findings` for every row of `df`.

        `keys` identify a version, such as a path and a revision; they may be null or duplicated. A
        finding has a `kind`, and zero-based `start` and exclusive `end` offsets in code points. Findings
        are sorted by start, then by rule order. Null and empty texts have no findings, long texts
        are scanned in full, and empty input gives an empty result. Other columns are ignored.
        """
        hashed = df.select(
            struct(*keys).alias("origin"),
            unhex(sha2(null_to_empty(df[text_col]), 256)).alias("blob"),
            null_to_empty(df[text_col]).alias("text"),
        )
        paths = materialize(hashed.drop("text"), "blob-paths")
        pending, n_pending = materialize_and_count(
            self._pending(paths), "pending-blobs"
        )
        if n_pending:
            self._record(
                pending,
                _scan_blobs(hashed.join(pending, ["blob", "origin"]), self.rules),
            )
        path_findings = null_safe_join(
            paths, self._current_findings(), ["blob"], "left"
        )
        return path_findings.select(
            "origin.*", coalesce("findings", array()).alias("findings")
        )

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the versions of the `rules` that ran and their `findings`."""
        completed_ids = sorted(
            files.list_completed_partition_values(self.spark, self.root, "entry")
        )
        if not completed_ids:
            return create_local_df(self.spark, [], _ENTRY_SCHEMA)
        entry_paths = [
            files.literal(f"{self.root}/entry={entry_id}") for entry_id in completed_ids
        ]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*entry_paths)

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _pending(self, paths: DataFrame) -> DataFrame:
        """Return the blobs that still have `rules` to run, each with one `origin` to read it from."""
        blobs = paths.groupBy("blob").agg(F.min("origin").alias("origin"))
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        pending_rules = array_except(self._versions(), coalesce("seen", array()))
        return (
            blobs.join(scanned, "blob", "left")
            .select("blob", "origin", pending_rules.alias("rules"))
            .filter("size(rules) > 0")
        )

    def _record(self, pending: DataFrame, findings: DataFrame) -> None:
        entry_path = f"{self.root}/entry={uuid.uuid4().hex}"
        pending.join(findings, "blob", "left").select(
            *_ENTRY_SCHEMA.names
        ).write.parquet(entry_path)
        files.write_success_marker(self.spark, entry_path)

    def _current_findings(self) -> DataFrame:
        """Return the findings of the current rule versions, omitting blobs that have none."""
        all_findings = self.entries().select("blob", inline("findings"))
        ranked = all_findings.withColumn(
            "rank", array_position(self._versions(), col("rule")).cast("int")
        )
        kind = element_at(lit([rule.kind for rule in self.rules]), col("rank")).alias(
            "kind"
        )
        sorted_findings = sort_array(collect_set(struct("start", "rank", "end", kind)))
        findings = transform(
            sorted_findings, lambda finding: finding.dropFields("rank")
        )
        return ranked.filter("rank > 0").groupBy("blob").agg(findings.alias("findings"))


def format_findings(findings: Column) -> Column:
    """Format findings as a comma-separated list of `kind:start:end`."""
    return array_join(
        transform(findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
        ",",
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Run each blob's pending `rules` over its `text`. Match end offsets are the running sum of `advance`."""
    rule_matches = [
        struct(lit(rule.version).alias("rule"), _matches(rule).alias("matches"))
        for rule in rules
    ]
    matches = (
        blobs.select("blob", inline(array(*rule_matches)))
        .select("blob", "rule", posexplode("matches").alias("nth", "match"))
        .select("blob", "rule", "nth", "match.*")
        .distinct()
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("blob", "rule").orderBy("nth")
    )
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    valid_matches = matches.withColumn("end", end_offset).filter("is_long_enough")
    return valid_matches.groupBy("blob").agg(collect_list(finding).alias("findings"))


def _matches(rule: SecretRule) -> Column:
    """Return each match's `advance` past the previous match's end and its finding's `length`, or null if skipped."""
    text, pattern = col("text"), lit(rule.pattern)

    def measure_match(segment: Column) -> Column:
        length = F.length(segment["match" if rule.whole_match else "secret"])
        advance = F.length(segment["skipped"]) + F.length(segment["match"])
        is_long_enough = F.length(segment["secret"]) >= rule.min_length
        return struct(
            advance.alias("advance"),
            length.alias("length"),
            is_long_enough.alias("is_long_enough"),
        )

    segments = arrays_zip(
        split(text, rule.pattern).alias("skipped"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    has_keyword = (
        reduce(or_, map(text.contains, rule.keywords)) if rule.keywords else lit(True)
    )
    should_scan = (
        array_contains("rules", rule.version) & has_keyword & text.rlike(rule.pattern)
    )
    return when(
        should_scan,
        transform(
            F.filter(segments, lambda segment: segment["match"].isNotNull()),
            measure_match,
        ),
    )
