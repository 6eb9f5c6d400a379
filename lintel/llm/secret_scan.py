"""Scan text for credentials and use ownership to distinguish live secrets from copied examples.

A regex alone cannot distinguish a leaked key from a tutorial's sample key, but corpus-wide counts can: a sample key
appears under many unrelated owners, while a leaked key appears under one, in any number of that owner's repositories.
Candidate values are hashed before they leave the task that found them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from lintel.llm.batches import split_text_batches
from lintel.llm.corpus import read_table, row_key, text_or_empty
from lintel.llm.joins import skew_aware_lookup
from lintel.operators.group_batches import Batches, map_batches
from lintel.sources.scratch import coalesce_small_output, stage


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of secret.

    The candidate is the last capture group of ``pattern``, or the whole match if there are no groups, and must have at
    least ``min_length`` characters. Matches are leftmost and non-overlapping. The pattern must behave identically in
    Python's ``re`` and in RE2.
    """

    kind: str
    pattern: str
    min_length: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 18),
    Detector("hex", r"[0-9a-f]{16,}"),
)

# Published token formats and contexts where credentials commonly appear.
FURTHER_DETECTORS = (
    Detector(
        "provider",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Detector(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"
    ),
    Detector("bearer", r"\bBearer\x20+([A-Za-z0-9._~+/=-]{20,})"),
    Detector("url_password", r"://[^\s/:@]+:([^\s/@]{8,})@"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})-----END",
    ),
)
DETECTORS = BASE_DETECTORS + FURTHER_DETECTORS

_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}|12345678|[<${]"
)
_MIN_ENTROPY_BITS = 2.8
_OFFSET_COLUMNS = ("start", "end", "match_start")
_CANDIDATE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **dict.fromkeys(_OFFSET_COLUMNS, pa.int64()),
        "secret_hash": pa.string(),
        "looks_live": pa.bool_(),
    }
)


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
) -> DataFrame:
    """Return one row per candidate secret in the full texts of ``docs``. ``repository`` and ``owner`` are column names.

    Returns ``doc_id``, the row's ``key``, ``kind``, the value's ``start`` and ``end`` (code points, end exclusive),
    the ``match_start`` of the full regex match, ``secret_hash``, the counts of distinct ``repositories`` and ``owners``
    with the same value anywhere in the corpus, and a ``verdict``:

    - ``example``: it appears under at least ``min_example_owners`` owners;
    - ``implausible``: it is a placeholder, a plain word or number, or has too little entropy to have been generated;
    - ``live``: it looks generated and belongs to one owner;
    - ``shared``: it looks generated and appears under a few owners, for example after a fork.

    Null texts, empty texts and empty input produce no candidates. A null owner counts as one owner, and a null
    repository as one repository of its owner. Duplicate rows produce duplicate candidates, each with its row's id, but
    do not increase the owner or repository counts. Other columns are ignored.
    """
    ownership_cols = (
        col(repository).cast("string").alias("repository"),
        col(owner).cast("string").alias("owner"),
    )
    texts = docs.select(row_key(), *ownership_cols, text_or_empty())
    candidate_fields = "kind string, start long, end long, match_start long, secret_hash string, looks_live boolean"
    schema = f"key {dict(texts.dtypes)['key']}, repository string, owner string, {candidate_fields}"
    candidates = stage(map_batches(texts, partial(_find_candidates, detectors), schema))

    per_owner = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
    )
    counts = (F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    ownership = stage(per_owner.count().groupBy("secret_hash").agg(*counts))
    verdict = (
        when(col("owners") >= min_example_owners, "example")
        .when(~col("looks_live"), "implausible")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    classified = skew_aware_lookup(
        candidates, ownership, "secret_hash", "inner"
    ).withColumn("verdict", verdict)
    doc_id = col("key.doc_id").cast("long").alias("doc_id")
    return classified.select(
        doc_id,
        "key",
        "kind",
        *_OFFSET_COLUMNS,
        "secret_hash",
        "repositories",
        "owners",
        "verdict",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, treating the document as a repository and its source as the owner.

    Spans are formatted as ``kind:start:end``. For ``BASE_DETECTORS`` a span covers the full match, so an assignment
    starts at its name; for ``FURTHER_DETECTORS`` it covers only the value. ``spans`` lists all base detector
    candidates, plus any others classified as live or shared. ``live_spans`` lists the secrets to revoke first. Every
    row is reported with the spans of its own text, even if its id is null or duplicated.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    kind, verdict = col("kind"), col("verdict")
    is_base = kind.isin([detector.kind for detector in BASE_DETECTORS])
    secrets = scan_secrets(docs, repository="doc_id", owner="source").distinct()
    secrets = secrets.withColumn(
        "start", when(is_base, col("match_start")).otherwise(col("start"))
    )
    per_document = secrets.groupBy("key").agg(
        *(
            count_if(kind == detector.kind).alias(f"n_{detector.kind}")
            for detector in BASE_DETECTORS
        ),
        _format_spans(is_base).alias("base_sha256"),
        _format_spans(is_base | verdict.isin("live", "shared")).alias("spans"),
        _format_spans(verdict == "live").alias("live_spans"),
        *(
            count_if(verdict == name).alias(f"n_{name}")
            for name in ("live", "shared", "example")
        ),
        F.max("repositories").alias("most_repositories"),
        F.max("owners").alias("most_owners"),
    )
    summary_cols = per_document.columns[1:]
    report = skew_aware_lookup(
        stage(docs.select(row_key())), stage(coalesce_small_output(per_document)), "key"
    )
    report = (
        report.select("key.doc_id", *summary_cols).fillna("").fillna(0, summary_cols)
    )
    return report.withColumn("base_sha256", sha2("base_sha256", 256))


def _format_spans(condition: Column) -> Column:
    order = array_position(lit([detector.kind for detector in DETECTORS]), col("kind"))
    span = struct(
        "start",
        order.alias("order"),
        concat_ws(":", "kind", "start", "end").alias("text"),
    )
    return array_join(sort_array(collect_list(when(condition, span)))["text"], ",")


def _find_candidates(detectors: Sequence[Detector], batches: Batches) -> Batches:
    """Prefilter texts with RE2 in linear time, then extract candidates and offsets from the few that match."""
    for batch in split_text_batches(batches):
        row_indices, candidates = [], []
        for detector in detectors:
            for row_idx in np.flatnonzero(
                pc.match_substring_regex(batch["text"], detector.pattern)
            ):
                for candidate in _run_detector(
                    detector, batch["text"][row_idx].as_py()
                ):
                    row_indices.append(row_idx)
                    candidates.append(candidate)
        if candidates:
            metadata = batch.drop_columns("text").take(row_indices)
            spans = pa.RecordBatch.from_pylist(candidates, _CANDIDATE_SCHEMA)
            yield pa.record_batch(
                metadata.columns + spans.columns,
                metadata.schema.names + spans.schema.names,
            )


def _run_detector(detector: Detector, text: str) -> Iterator[dict]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        start, end = match.span(match.re.groups)
        if end - start >= detector.min_length:
            value = text[start:end]
            secret_hash = hashlib.sha256(value.encode()).hexdigest()
            offsets = dict(start=start, end=end, match_start=match.start())
            yield dict(
                kind=detector.kind,
                **offsets,
                secret_hash=secret_hash,
                looks_live=_is_likely_secret(value),
            )


def _is_likely_secret(value: str) -> bool:
    if (
        _PLACEHOLDER.search(value)
        or sum(bool(re.search(regex, value)) for regex in ("[a-z]", "[A-Z]", "[0-9]"))
        < 2
    ):
        return False
    char_probs = [count / len(value) for count in Counter(value).values()]
    return -sum(prob * math.log2(prob) for prob in char_probs) >= _MIN_ENTROPY_BITS
