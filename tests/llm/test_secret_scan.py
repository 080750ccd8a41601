"""Tests for secret scanning. All credentials are fake."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col, explode

from layerlake.llm import queries
from layerlake.llm.secret_scan import (
    BASE_RULES,
    BlobScanCache,
    SecretRule,
    format_findings,
)
from tests.llm.support import create_documents_df, uses_python_udf, table
from tests.support import values

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2
HISTORY_SCHEMA = "path string, revision int, text string"
PLAIN_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def brute_force(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(PLAIN_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    findings = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *[sum(span[1] == i for span in spans) for i in range(3)],
        sha256(findings.encode()).hexdigest(),
        findings,
    )


def collect_findings(scanned_df):
    return values(scanned_df.withColumn("findings", format_findings(col("findings"))))


def test_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token=",
        "SECRET: ",
        "Api_Key' = \"",
        "ſecret=",
        "short",
        " ",
        "\n",
        "𝄞",
        HEX,
        HEX[:20],
        ACCESS,
        "AKIA1",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)] + [
        None,
        f"{HEX} " * 20_000,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [(doc_id, *brute_force(text or "")) for doc_id, text in enumerate(texts)]
    assert values(queries.document_secrets(spark, str(tmp_path))) == expected


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # Each case is (fake credential, assignment count, access key count, hex string count, spans).
    cases = [
        ("token=12345678", 1, 0, 0, "assign:0:14"),
        ("password = 1234567", 0, 0, 0, ""),
        ("token=token = 12345678", 0, 0, 0, ""),
        ("token=short secret:12345678", 1, 0, 0, "assign:12:27"),
        ('𝄞 "API_KEY": "made-up-1"', 1, 0, 0, "assign:3:23"),
        (
            f"secret={HEX} passwd={ACCESS}",
            2,
            1,
            1,
            "assign:0:39,hex:7:39,assign:40:63,access:47:63",
        ),
        (f"{HEX}apikey=12345678", 1, 0, 1, "hex:0:33,assign:32:47"),
    ]
    create_documents_df(spark, enumerate(text for text, *_ in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert values(queries.document_secrets(spark, str(tmp_path))) == [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, *counts, spans) in enumerate(cases)
    ]


def test_scans_only_uncached_blob_rule_pairs(spark, tmp_path):
    def count_cached_pairs() -> int:
        return cache.entries().select(explode("rules")).count()

    cache, history = BlobScanCache(spark, str(tmp_path), BASE_RULES), [
        ("a", 1, HEX),
        ("b", 1, HEX),
        ("a", 2, "pin 1234"),
    ]
    first = collect_findings(
        cache.scan(table(spark, history, HISTORY_SCHEMA), ["path", "revision"])
    )
    assert (
        first == [("a", 1, "hex:0:32"), ("a", 2, ""), ("b", 1, "hex:0:32")]
        and count_cached_pairs() == 2 * 3
    )

    history += [("c", 3, HEX), ("c", 4, ACCESS)]
    second = collect_findings(
        cache.scan(table(spark, history, HISTORY_SCHEMA), ["path", "revision"])
    )
    assert (
        second == [*first, ("c", 3, "hex:0:32"), ("c", 4, "access:0:16")]
        and count_cached_pairs() == 3 * 3
    )

    cache = BlobScanCache(
        spark, str(tmp_path), (*BASE_RULES[:2], SecretRule("hex", r"\b[0-9a-f]{4}\b"))
    )
    third = collect_findings(
        cache.scan(table(spark, history, HISTORY_SCHEMA), ["path", "revision"])
    )
    assert [row[2] for row in third] == [
        "",
        "hex:4:8",
        "",
        "",
        "access:0:16",
    ] and count_cached_pairs() == 3 * 4


def test_detects_known_formats_and_handles_edge_case_rows(spark, tmp_path):
    private_key = "-----BEGIN PRIVATE KEY-----\nTUFERVVQ\n-----END PRIVATE KEY-----"
    rows = [(None, HEX), (None, HEX), (1, None), (2, ""), (3, private_key)]
    rows += [(4, "ftp://me:madeup@host"), (5, "ghp_" + "Z" * 36)]
    cache = BlobScanCache(spark, str(tmp_path))
    assert cache.scan(create_documents_df(spark, []), ["doc_id"]).collect() == []
    scanned_df = cache.scan(create_documents_df(spark, rows), ["doc_id"])
    assert not uses_python_udf(scanned_df)
    assert collect_findings(scanned_df) == [
        (None, "hex:0:32"),
        (None, "hex:0:32"),
        (1, ""),
        (2, ""),
        (3, f"private_key:0:{len(private_key)}"),
        (4, "url_password:9:15"),
        (5, "service_token:0:40"),
    ]
