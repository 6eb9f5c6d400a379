"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import re

from lintel.llm.secret_scan import document_secrets, scan_secrets
from tests.helpers import assert_same_rows, make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)

FILE_SCHEMA = "doc_id long, text string, project string, team string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def find_base_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def assert_base_spans(spark, input_dir):
    report = {row.doc_id: row for row in document_secrets(spark, input_dir).collect()}
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(input_dir, "documents")
    }
    assert report.keys() == texts.keys()
    for doc_id, row in report.items():
        spans = find_base_spans(texts[doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind, *_ in BASE_RULES] == [
            sum(kind in span for span in spans) for kind, *_ in BASE_RULES
        ]
        assert [span for span in row.spans.split(",") if span in spans] == spans
    return report


def test_corpus_spans_match_reference_regex_scan(spark, large_dir):
    assert any(row.n_live for row in assert_base_spans(spark, large_dir).values())


def test_spans_use_code_point_offsets_and_short_matches_are_dropped_without_rescanning(
    spark, tmp_path
):
    texts = [
        None,
        "",
        '😀é API_KEY\' : "Zx81kQp0Lm47" AKIA0123456789ABCD AKIA0123456789ABC',
        "token=0f1e2d3c4b5a69788796 0123456789abcde",
        "token=secret = Zx81kQp0Lm47 to\u212aen=Zx81kQp0Lm47",
        "see https://bob:Hq7zP2mK9wLx@db.invalid and ghp_Zx81kQp0Lm47Hq7zP2mK9wLx",
        "filler " * 50_000 + "passwd=Nn3vB8cX1zLq",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = assert_base_spans(spark, str(tmp_path))
    assert report[2].spans == "assign:3:27,access:29:47"
    assert report[3].spans == "assign:0:26,hex:6:26"
    assert report[4].spans == ""
    assert (
        report[5].spans == report[5].live_spans == "url_password:16:28,provider:44:72"
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark, any_route):
    example_secret = "token=Tut0r1alK3y9Zq"
    live_secret = "token=Zx81kQp0Lm47"
    shared_secret = "token=Hq7zP2mK9wLx"
    rows = [
        *((n, example_secret, "docs", f"team{n % 4}") for n in range(20)),
        *(
            (100 + n, f"{live_secret} {live_secret}", f"service{n}", "acme")
            for n in range(5)
        ),
        (200, shared_secret, "app", "acme"),
        (201, shared_secret, "app", None),
        (300, "password=your_password_1", "app", "acme"),
        (301, "4417744280351547", "app", "acme"),
    ]
    findings_df = scan_secrets(make_df(spark, FILE_SCHEMA, rows), "project", "team")
    summary_df = findings_df.selectExpr(
        "doc_id div 100 AS case", "repositories", "owners", "verdict"
    )
    assert collect_sorted(summary_df.groupBy(*summary_df.columns).count()) == [
        (0, 4, 4, "example", 20),
        (1, 5, 1, "live", 10),
        (2, 2, 2, "shared", 2),
        (3, 1, 1, "implausible", 2),
    ]
    assert "Zx81kQp0Lm47" not in str(findings_df.collect())


def test_duplicate_edge_case_rows_repeat_findings_without_inflating_owner_count(spark):
    secret_row = (None, "secret: Zx81kQp0Lm47", None)
    findings_df = scan_secrets(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, secret_row, secret_row])
        ),
        "doc_id",
        "source",
    )
    assert (
        collect_sorted(
            findings_df, "doc_id", "start", "repositories", "owners", "verdict"
        )
        == [(None, 8, 1, 1, "live")] * 2
    )
    assert scan_secrets(documents(spark, []), "doc_id", "source").collect() == []


def test_reports_spans_per_row_with_duplicate_or_null_ids(spark, tmp_path):
    token = "token=Zx81kQp0Lm47"
    digest = "see 0f1e2d3c4b5a69788796"
    rows = [
        (1, token, "a"),
        (1, digest, "a"),
        (1, None, "a"),
        (None, token, None),
        *[(2, digest, "b")] * 300,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        collect_sorted(
            document_secrets(spark, str(tmp_path)),
            "doc_id",
            "n_assign",
            "n_hex",
            "spans",
        ),
        [
            (
                doc_id,
                int(text == token),
                int(text == digest),
                ",".join(find_base_spans(text)),
            )
            for doc_id, text, _ in rows
        ],
    )


def test_assignment_span_starts_at_key_but_is_classified_by_value(spark, tmp_path):
    rows = [
        (1, "a token=Zx81kQp0Lm47", "a"),
        (2, "passwd: 'Zx81kQp0Lm47'", "b"),
        (3, "password = Zx81kQp0Lm4", "c"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_sorted(
        document_secrets(spark, str(tmp_path)), "doc_id", "spans", "most_owners"
    )
    assert report == [(1, "assign:2:20", 2), (2, "assign:0:21", 2), (3, "", 0)]
    findings_df = scan_secrets(documents(spark, rows), "doc_id", "source")
    assert collect_sorted(findings_df, "doc_id", "match_start", "start", "end") == [
        (1, 2, 8, 20),
        (2, 0, 9, 21),
    ]
