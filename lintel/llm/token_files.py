"""Read and write a corpus as binary files of token ids, in ascending ``doc_id`` order.

The output folder contains one Simple-8b shard per task (see ``token_shard``) and a Parquet ``manifest`` with each
shard's offset in the token stream. Each task attempt writes to a unique file name, and the manifest, which Spark
commits last, lists only successful attempts. A lost executor can leave an orphaned file but cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
import zlib
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, spark_partition_id, xxhash64

from lintel.llm.batches import (
    SMALL_BATCH_SETTINGS,
    split_ranges_by_size,
    split_text_batches,
)
from lintel.llm.corpus import (
    resolve_filesystem,
    read_table,
    get_tokenizer_path,
    text_or_empty,
)
from lintel.llm.text_encoder import TextEncoder
from lintel.llm.token_shard import ShardReader, ShardWriter
from lintel.operators.group_batches import Batches, map_batches
from lintel.session import session_settings, get_shuffle_partitions
from lintel.sources.files import Folder
from lintel.sources.scratch import create_scratch_folder

BYTE_BPE = "byte_bpe_50k.json"
END_ID = 2

_IDS_PER_BATCH = 1 << 18


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID
) -> None:
    """Encode each full text with the ``tokenizer`` file, append ``end_id``, and write the ids to the folder ``path``.

    A null or empty text is encoded as just ``end_id``. Every row is written: null ids sort first, and rows with
    duplicate ids are ordered by text prefix and then text hash, spanning several shards if there are many. Other
    columns are ignored, and empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already
    contains a manifest. ``path`` must be accessible to executors through Arrow.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{folder.path} already holds token files")
    folder.create()
    definition = Path(tokenizer or get_tokenizer_path(BYTE_BPE)).read_text(
        encoding="utf-8"
    )

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty(), spark_partition_id().alias("split")
    )
    sort_keys = ("doc_id", left("text", lit(16)), xxhash64("text"))
    sorted_texts = (
        texts.repartitionByRange(*sort_keys, "split")
        .drop("split")
        .sortWithinPartitions(*sort_keys)
    )
    write_shard = partial(_write_shard, folder.path, definition, end_id)
    shards = map_batches(
        sorted_texts, write_shard, "shard int, file string, n_docs long, n_tokens long"
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    with session_settings(docs.sparkSession, SMALL_BATCH_SETTINGS):
        shards.withColumn("start", start_offset).write.parquet(
            f"{folder.path}/manifest"
        )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids`` from ``path``.

    ``start`` is the document's token offset in the corpus. The checksum treats ids as little-endian 32-bit integers.
    """
    path = Folder(spark, path).path
    shards = spark.read.parquet(f"{path}/manifest").repartitionByRange(
        get_shuffle_partitions(spark), "shard"
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return map_batches(shards, partial(_read_shards, path, with_ids), schema)


def round_trip_token_files(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in scratch space, and return the index read back from those files."""
    path = create_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, path)
    return read_token_files(docs.sparkSession, path, with_ids=False)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, length and checksum."""
    return round_trip_token_files(read_table(spark, data_dir, "documents"))


def _write_shard(
    folder: str, definition: str, end_id: int, batches: Batches
) -> Batches:
    slices = split_text_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    encoder = TextEncoder(definition)
    shard_id = TaskContext.get().partitionId()
    filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.s8b"
    fs, path = resolve_filesystem(f"{folder}/{filename}")
    with fs.open_output_stream(path) as sink:
        writer = ShardWriter(sink)
        for batch in chain([first_batch], slices):
            ids, lengths = encoder.encode(batch["text"])
            writer.append(
                batch["doc_id"], lengths + 1, np.insert(ids, np.cumsum(lengths), end_id)
            )
        n_docs, n_tokens = writer.finish()
    entry = {
        "shard": pa.array([shard_id], pa.int32()),
        "file": [filename],
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
    }
    yield pa.record_batch(entry)


def _read_shards(folder: str, with_ids: bool, manifest: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        fs, path = resolve_filesystem(f"{folder}/{entry['file']}")
        with fs.open_input_file(path) as source:
            yield from _decode_documents(ShardReader(source), entry["start"], with_ids)


def _decode_documents(
    reader: ShardReader, shard_offset: int, with_ids: bool
) -> Batches:
    for start, stop in split_ranges_by_size(
        np.diff(reader.doc_offsets), _IDS_PER_BATCH
    ):
        doc_offsets = reader.doc_offsets[start : stop + 1]
        ids, relative_offsets = (
            reader.ids(doc_offsets[0], doc_offsets[-1]).astype("<u4"),
            doc_offsets - doc_offsets[0],
        )
        columns = {
            "doc_id": reader.doc_ids[start:stop],
            "start": shard_offset + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids_crc32": [
                zlib.crc32(ids[begin:end])
                for begin, end in pairwise(relative_offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                relative_offsets, ids.astype(np.int32)
            )
        yield pa.record_batch(columns)
