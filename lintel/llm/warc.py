"""Read web archive files (WARC, ISO 28500) and parse their records into columns."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    decode,
    encode,
    get,
    instr,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    nullifzero,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
)

from lintel.llm.corpus import resolve_filesystem
from lintel.operators.group_batches import Batches, map_batches
from lintel.operators.reshape import explode_variants

# Match the WARC header block and, if present, the HTTP header block.
_HEADER_LINES = r"(?:[^\r\n]++\r?+\n?+)*+(?:\r?\n)?+"
_HEADER_BLOCKS = rf"\A(WARC/{_HEADER_LINES})(HTTP/{_HEADER_LINES})?"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_BATCH_BYTES = 8 << 20


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or ``.gz`` archives at ``path`` into one row per record, with ``file`` and binary ``record``.

    Each file is streamed by one task, which buffers a few megabytes of records at a time. Bytes between records are
    skipped. If an uncompressed file ends mid-record, the partial record is returned.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    return map_batches(files, _read_files, "file string, record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into a row of fields. Missing or malformed fields are null.

    ``headers`` holds the HTTP headers in their original order, with lowercase names. ``payload`` is the rest of the
    content block. ``truncated`` is true if the record has a WARC-Truncated header or is shorter than declared.
    """
    prefix_bytes = (
        octet_length(substring_index(col("record").cast("string"), "\r\n\r\n", 2)) + 4
    )
    # Latin-1 decodes each byte to one character, so string offsets equal byte offsets in the record.
    prefix = decode(substring("record", lit(1), prefix_bytes), "ISO-8859-1")
    warc, http = (regexp_extract("start", _HEADER_BLOCKS, group) for group in (1, 2))
    # The generator ensures that headers are extracted only once, however many field filters Spark pushes down.
    headers = explode_variants([{"warc": warc, "http": http}])
    split = (
        records.select("record", prefix.alias("start"))
        .select("record", headers)
        .withColumn("names", lower("warc"))
    )

    def warc_field(name: str) -> Column:
        offset = nullifzero(instr("names", f"\n{name.lower()}:")) + len(name) + 2
        return nullif(
            btrim(substring_index(substr("warc", offset), "\n", 1), lit(" \t\r")),
            lit(""),
        )

    header_bytes = length("warc") + length("http")
    end = length("warc") + warc_field("Content-Length").try_cast("int").cast("long")
    payload_bytes = least(end, length("record")) - header_bytes
    return split.select(
        warc_field("WARC-Record-ID").alias("record_id"),
        lower(warc_field("WARC-Type")).alias("warc_type"),
        make_valid_utf8(
            encode(warc_field("WARC-Target-URI"), "ISO-8859-1").cast("string")
        ).alias("target_uri"),
        warc_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        warc_field("WARC-Profile").alias("profile"),
        warc_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            warc_field("WARC-Truncated").isNotNull()
            | (end > length("record")).eqNullSafe(True)
        ).alias("truncated"),
        regexp_extract("http", r"\AHTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _header_fields(col("http")).alias("headers"),
        substring("record", header_bytes + 1, payload_bytes.cast("int")).alias(
            "payload"
        ),
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase ``name``, or null if there is none."""
    return get(headers["value"], array_position(headers["name"], name).cast("int") - 1)


def _header_fields(header_block: Column) -> Column:
    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, instr(line, ":") + 1)
        return struct(
            lower(name).alias("name"), btrim(value, lit(" \t")).alias("value")
        )

    unfolded = regexp_replace(header_block, r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]+:[^\r\n]*)"), 1), parse_field
    )


def _read_files(batches: Batches) -> Batches:
    for file in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, path = resolve_filesystem(file)
        with filesystem.open_input_stream(path) as stream:
            buffer, buffered_bytes = [], 0
            for record in _records(io.BufferedReader(stream)):
                buffer.append(record)
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.record_batch(
                        {"file": [file] * len(buffer), "record": buffer}
                    )
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.record_batch({"file": [file] * len(buffer), "record": buffer})


def _records(stream: io.BufferedReader) -> Iterator[bytes]:
    """Yield raw records. Blocks are read by Content-Length, so a WARC header in a payload does not start a record."""
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length_match = _CONTENT_LENGTH.search(b"".join(header_lines))
            yield b"".join(
                [
                    *header_lines,
                    stream.read(int(length_match[1]) if length_match else 0),
                ]
            )
