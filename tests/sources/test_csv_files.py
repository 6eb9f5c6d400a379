"""Test CSV ingestion on synthetic files, some of them deliberately malformed."""

import bz2
import csv
import gzip
import random
from datetime import datetime

import pytest

from lintel.session import session_settings
from lintel.sources.csv_files import WHOLE_FILE_SETTING, CsvFiles
from lintel.sources.landing import list_deliveries, open_deliveries, restore_deliveries
from tests.helpers import assert_same_rows, make_df, collect_sorted

SPLIT_FILE_CONF = {WHOLE_FILE_SETTING: "0", "spark.sql.files.maxPartitionBytes": "300"}


@pytest.fixture(params=["whole", "in blocks"])
def either_way(request, spark):
    with session_settings(
        spark, SPLIT_FILE_CONF if request.param == "in blocks" else {}
    ):
        yield


def test_reader_uses_per_file_headers_and_repairs_ragged_records(
    spark, tmp_path, either_way
):
    files = {
        "plain.csv": "a,b\n1,2,surplus\n3\n\n4,\n  \n",
        "reordered.csv": '\ufeff" B ",note,A,b\r\n" x ",ignored,"q""uote",second b',
        "partial.csv": "\n\nb\r5\r",
        "header only.csv": "a,b",
        "empty.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    expected = [
        ("1", "2"),
        ("3", None),
        ("4", ""),
        ("  ", None),
        ('q"uote', " x "),
        (None, "5"),
    ]
    assert_same_rows(
        CsvFiles(spark, str(tmp_path)).read(["a", "b"]).collect(), expected
    )


def test_quoted_newlines_are_preserved_across_block_boundaries(
    spark, tmp_path, either_way
):
    rng = random.Random(8)
    records = [
        [
            str(n),
            *("".join(rng.choices('ab,"\n\né', k=rng.randrange(12))) for _ in "ab"),
        ]
        for n in range(300)
    ]
    with open(tmp_path / "export.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([["n", "a", "b"], *records])
    assert_same_rows(
        CsvFiles(spark, str(tmp_path)).read(["n", "a", "b"]).collect(), records
    )


def test_quoted_field_can_span_multiple_blocks(spark, tmp_path, either_way):
    long_field = "a long, long advert\n\n" * 100
    (tmp_path / "export.csv").write_text(f'n,a\n1,x\n2,"{long_field}"\n3,y\n')
    assert collect_sorted(CsvFiles(spark, str(tmp_path)).read(["n", "a"])) == [
        ("1", "x"),
        ("2", long_field),
        ("3", "y"),
    ]


def test_compressed_files_are_decompressed_regardless_of_size(
    spark, tmp_path, either_way
):
    content = ("n,a\n" + "".join(f'{n},"x\ny"\n' for n in range(1000))).encode()
    for name, compress in {
        "a.csv.gz": gzip.compress,
        "b.csv.bz2": bz2.compress,
        "c.csv": bytes,
    }.items():
        (tmp_path / name).write_bytes(compress(content))
    expected = [(str(n), "x\ny") for n in range(1000)] * 3
    assert_same_rows(
        CsvFiles(spark, str(tmp_path)).read(["n", "a"]).collect(), expected
    )


def test_unclosed_quote_does_not_drop_other_records(spark, tmp_path, either_way):
    (tmp_path / "broken.csv").write_text(
        'a,b\n0,"open\n' + "".join(f"{n},x\n" for n in range(1, 300))
    )
    assert {
        row.a for row in CsvFiles(spark, str(tmp_path)).read(["a"]).collect()
    } == set(map(str, range(300)))


def test_column_names_are_merged_from_all_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("A,b\n1,2\n")
    (tmp_path / "2.csv").write_text("a,,Agent.Note\n1,2,3\n")
    files = CsvFiles(spark, str(tmp_path))
    assert files.column_names() == ["a", "b", "agent.note"]
    assert_same_rows(
        files.read(files.column_names()).collect(), [("1", "2", None), ("1", None, "3")]
    )


def test_restored_deliveries_preserve_id_name_and_arrival_time(spark, tmp_path):
    deliveries = [
        (-1, "é/[x]*.csv", datetime(2018, 11, 4, 0, 30, 0, 120), ""),
        (2, "", datetime(2026, 1, 1), "a\n1"),
    ]
    restore_deliveries(make_df(spark, "listing_files", deliveries), str(tmp_path))
    metadata_df = list_deliveries(spark, str(tmp_path)).drop("path")
    assert collect_sorted(metadata_df) == [delivery[:3] for delivery in deliveries]


def test_file_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    for name in ("day [1] 100%.csv", "day 1 100%.csv"):
        (tmp_path / name).write_text(f"name\n{name}\n")
    (path,) = (
        list_deliveries(spark, str(tmp_path))
        .filter("contains(file_name, '[')")
        .select("path")
        .first()
    )
    assert collect_sorted(open_deliveries(spark, [path]).read(["name"])) == [
        ("day [1] 100%.csv",)
    ]
