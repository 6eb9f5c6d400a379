"""Tests for WARC parsing and revisit resolution. All archives, including the malformed records, are synthetic."""

import gzip
import random

from lintel.llm.revisits import resolve_revisits
from lintel.llm.warc import parse_records, read_warc_files
from lintel.session import session_settings
from tests.helpers import make_df, recorded_writes, collect_sorted
from tests.llm.corpora import with_conflicting_columns

URL = "http://a.example/page"
WARC_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(kind, name, second, block, url=URL, fields=()):
    date = (
        f"2026-01-01T00:{second // 60:02d}:{second % 60:02d}Z"
        if second is not None
        else "unknown"
    )
    warc_headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *warc_headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def http(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode() + body


def response(name, second, headers=('ETag: "1"',), status=200, **options):
    return record(
        "response", name, second, http(status, headers, name.encode()), **options
    )


def revisit(name, second, headers=('ETag: "1"',), url=URL, fields=()):
    return record(
        "revisit", name, second, http(304, headers), url, [WARC_PROFILE_HEADER, *fields]
    )


def parse_test_records(spark, records):
    return parse_records(
        with_conflicting_columns(
            make_df(spark, "record binary", [(content,) for content in records])
        )
    )


def parse_and_resolve(spark, records):
    return resolve_revisits(
        with_conflicting_columns(parse_test_records(spark, records))
    )


def test_reads_warc_files_with_record_embedded_in_payload(spark, tmp_path):
    body = b"\xff\x00\r\n\r\n" + response("quoted", 1)
    records = [
        record(
            "response", "outer", 0, http(200, ["X-Long: a", "\tb", "x-long:c "], body)
        ),
        revisit("again", 2),
    ]
    (tmp_path / "a b.warc").write_bytes(
        b"".join(content + b"\r\n\r\n" for content in records)
    )
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(gzip.compress(content + b"\r\n\r\n") for content in records)
    )
    records_df = read_warc_files(spark, str(tmp_path))
    assert sorted(bytes(row.record) for row in records_df.collect()) == sorted(
        records * 2
    )
    outer = parse_records(records_df).filter("record_id = 'outer'").first()
    assert (outer.status, outer.payload, outer.truncated) == (200, body, False)
    assert outer.headers == [("x-long", "a b"), ("x-long", "c")]


def test_only_permitted_headers_are_replaced_or_added(spark):
    stored_headers = [
        'ETag: "1"',
        "Content-Length: 3",
        "Cache-Control: a",
        "Cache-Control: b",
    ]
    stored_headers += ["Set-Cookie: x", "Set-Cookie: y"]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "CACHE-CONTROL: c",
        "Expires: never",
        "Connection: close",
    ]
    non_canonical_url = "<HTTP://A.example:80/x/../page#top>"
    row = parse_and_resolve(
        spark,
        [
            response("old", 0, stored_headers),
            revisit("new", 1, revisit_headers, non_canonical_url),
        ],
    ).first()
    assert (row.outcome, row.response_id, row.payload, row.canonical_url) == (
        "resolved",
        "old",
        b"old",
        URL,
    )
    assert [": ".join(field) for field in row.headers] == [
        *("content-length: 3", "set-cookie: x", "set-cookie: y"),
        *('etag: W/"1"', "cache-control: c", "expires: never"),
    ]


def test_strongest_common_validator_takes_precedence(spark):
    last_modified = "Last-Modified: Mon, 01 Dec 2025 00:00:00 GMT"
    other_last_modified = "Last-Modified: Tue, 02 Dec 2025 00:00:00 GMT"
    records = [
        response("older", 0, ['ETag: "2"']),
        response(
            "stored",
            1,
            ['ETag: "1"', last_modified],
            fields=["WARC-Payload-Digest: sha1:AA"],
        ),
        revisit("a", 2, ['ETag: "1"', other_last_modified]),
        revisit("b", 2, ['ETag: "2"', last_modified]),
        revisit("c", 2, [last_modified]),
        revisit("d", 2, []),
        revisit("e", 2, fields=["WARC-Payload-Digest: sha1:BB"]),
        record(
            "revisit",
            "f",
            2,
            b"",
            fields=[WARC_PROFILE_HEADER, "WARC-Payload-Digest: SHA1:AA"],
        ),
        response("g", 2, status=304),
    ]
    assert collect_sorted(
        parse_and_resolve(spark, records),
        "record_id",
        "outcome",
        "validator",
        "payload",
    ) == [
        ("a", "resolved", "etag", b"stored"),
        ("b", "validator_mismatch", "etag", None),
        ("c", "resolved", "last-modified", b"stored"),
        ("d", "no_common_validator", None, None),
        ("e", "validator_mismatch", "payload_digest", None),
        ("f", "resolved", "payload_digest", b"stored"),
        ("g", "resolved", "etag", b"stored"),
    ]


def test_skewed_url_resolution_across_slices_matches_brute_force(spark, any_route):
    rng = random.Random(0)
    urls = [URL] * 10 + [f"http://b.example/{n}" for n in range(10)]
    visits = [
        (rng.randrange(100), f"r{n:03d}", rng.choice(urls), n % 12 == 0)
        for n in range(400)
    ]
    records = [
        (response if is_response else revisit)(name, second, url=url)
        for second, name, url, is_response in visits
    ]
    expected = [
        (
            name,
            max(
                [v for v in visits if v[3] and v[2] == url and v[0] < second],
                default=(0, None),
            )[1],
        )
        for second, name, url, is_response in visits
        if not is_response
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted(
                parse_and_resolve(spark, records), "record_id", "response_id"
            )
            == expected
        )


def test_heavily_duplicated_record_is_split_across_slices_and_fully_resolved(spark):
    records = [
        response("stored", 0),
        *[revisit("again", 1)] * 2000,
        response("later", 1),
    ]
    no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalescing), recorded_writes() as written_dfs:
        assert (
            collect_sorted(parse_and_resolve(spark, records), "response_id", "outcome")
            == [("stored", "resolved")] * 2000
        )
        (sliced_df,) = (df for df in written_dfs if "slice" in df.columns)
        assert max(collect_sorted(sliced_df.groupBy("slice").count(), "count")) < (500,)


def test_handles_malformed_and_edge_case_records(spark):
    long_body = b"x" * 3_000_000
    records = [
        *[record("response", "whole", 0, http(200, ['ETag: "1"'], long_body))] * 2,
        response("failed", 1, status=503),
        response("declared cut", 2, fields=["WARC-Truncated: length"]),
        response("cut short", 3)[:-2],
        response("undated", None),
        response("nowhere", 0, url=""),
        *[revisit("twice", 5)] * 2,
        revisit("no date", None),
        revisit("no url", 5, url=""),
        *(
            None,
            b"",
            b"\xff\xfe not a record",
            b"WARC/1.1\r\nContent-Length: 99999999999999999999\r\n\r\n",
        ),
    ]
    assert parse_test_records(spark, records).count() == len(records)
    assert collect_sorted(
        parse_and_resolve(spark, records).selectExpr(
            "record_id", "outcome", "length(payload)"
        )
    ) == [
        ("no date", "no_earlier_response", None),
        ("no url", "no_earlier_response", None),
        *[("twice", "resolved", len(long_body))] * 2,
    ]
    assert parse_and_resolve(spark, []).collect() == []
