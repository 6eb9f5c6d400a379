import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lintel.llm import simple8b
from lintel.llm.corpus import get_tokenizer_path
from lintel.llm.text_encoder import TextEncoder
from lintel.llm.token_files import (
    BYTE_BPE,
    read_token_files,
    round_trip_token_files,
    token_file_index,
    write_token_files,
)
from lintel.llm.token_shard import ShardReader, ShardWriter
from lintel.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_table_rows,
)

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)
FRAGMENTS = [
    *" \n\t\r.,'saZ7<é語\u00a0\u2003\u0085\x1c",
    "  ",
    "'ll",
    "the",
    "😀",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)


def reference_token_ids(texts, tokenizer_name=BYTE_BPE):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_index(rows):
    rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is not None, *row),
    )
    index, offset = [], 0
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        index.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    return index


def collect_in_file_order(index_df):
    return [tuple(row) for row in index_df.orderBy("start").collect()]


@settings(deadline=None)
@given(RUNS)
def test_simple8b_round_trips_any_bit_width_in_full_and_per_block(runs):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(0, (1 << bits) - 1, count, np.uint64, endpoint=True)
        for bits, count in runs
    ]
    ids = np.concatenate([np.empty(0, np.uint64), *parts])
    words, words_per_block = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(words), ids)
    for n, block in enumerate(np.split(words, np.cumsum(words_per_block))[:-1]):
        assert np.array_equal(
            simple8b.decode(block), ids[n * simple8b.BLOCK_IDS :][: simple8b.BLOCK_IDS]
        )


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_fills_one_word(selector):
    ids = np.full(
        simple8b.SELECTOR_COUNTS[selector],
        (1 << simple8b.SELECTOR_BIT_WIDTHS[selector]) - 1,
        np.uint64,
    )
    assert (simple8b.encode(ids)[0] >> 60).tolist() == [selector]


def test_simple8b_packs_first_id_in_low_bits_and_escapes_ids_over_60_bits():
    words, _ = simple8b.encode(
        np.array([0x11111, 0x22222, 0x33333, 0xA000000000000007], np.uint64)
    )
    assert words.tolist() == [0xD333332222211111, 0xF000000000000007, 0xA]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(reference_tokenizer.to_str())

    @settings(deadline=None, max_examples=500)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, lengths = encoder.encode(pa.array(["cut off", *texts])[1:])
        ids_per_text = [
            part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]
        ]
        assert ids_per_text == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_matches_reference()


def test_shard_reader_reads_arbitrary_ranges_and_rejects_truncated_file():
    ids = np.random.default_rng(1).integers(0, 50_000, 5000)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    writer.append(pa.array([None, 4]), np.array([1500, 1]), ids[:1501])
    writer.append(pa.array([9]), np.array([3499]), ids[1501:])
    assert writer.finish() == (3, 5000)
    content = sink.getvalue()
    shard = ShardReader(pa.BufferReader(content))
    assert (shard.doc_ids.to_pylist(), shard.doc_offsets.tolist()) == (
        [None, 4, 9],
        [0, 1500, 1501, 5000],
    )
    for start, stop in [(0, 5000), (1023, 1025), (1024, 2048), (4999, 5000), (7, 7)]:
        assert np.array_equal(shard.ids(start, stop), ids[start:stop])
    with pytest.raises(ValueError, match="end is missing"):
        ShardReader(pa.BufferReader(content[:-3]))


def test_corpus_round_trip_matches_reference_tokenizer(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert collect_in_file_order(token_file_index(spark, data_dir)) == expected_index(
        rows
    )


def test_round_trips_edge_case_rows_and_empty_input(spark):
    assert collect_in_file_order(
        round_trip_token_files(make_edge_case_documents(spark))
    ) == expected_index(row[:2] for row in EDGE_CASE_ROWS)
    assert round_trip_token_files(documents(spark, [])).collect() == []


def test_heavily_duplicated_row_is_spread_across_shards(spark, tmp_path):
    docs = spark.range(0, 900, numPartitions=9).selectExpr(
        "7 AS doc_id", "'one two' AS text"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_token_files(docs, str(tmp_path))
    assert (
        max(
            shard.n_docs
            for shard in spark.read.parquet(str(tmp_path / "manifest")).collect()
        )
        < 300
    )
    assert collect_in_file_order(
        read_token_files(spark, str(tmp_path), False)
    ) == expected_index([(7, "one two")] * 900)


def test_orphaned_shards_are_ignored_and_committed_output_is_not_overwritten(
    spark, tmp_path
):
    docs = documents(spark, ["one two", "three"])
    write_token_files(docs, str(tmp_path), end_id=50_256)
    shutil.copy(next(Path(tmp_path).glob("*.s8b")), tmp_path / "shard-000000-lost.s8b")
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids for row in stored_rows] == [
        [*ids, 50_256] for ids in reference_token_ids(["one two", "three"])
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path))
