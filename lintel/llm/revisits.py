"""Reconstruct full responses from the "not modified" revisit records of a web archive.

When a server returns 304, a crawler stores only that response. The payload is in the latest earlier full response for
the same URL, provided that their cache validators match. Its headers are then freshened from the 304, as in an HTTP
cache (RFC 9111, sections 3.2 and 4.3.4). The as-of lookup shuffles only keys; each payload is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lintel.llm.joins import skew_aware_lookup
from lintel.llm.urls import canonical_url
from lintel.llm.warc import header
from lintel.operators.dedup import first_per_key
from lintel.operators.reshape import explode_variants
from lintel.sources.scratch import coalesce_small_output, stage

# Headers that a 304 may update. Excludes those that describe the stored payload or the connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified record in ``records``, which has the output schema of ``parse_records``.

    These are the revisits with the server-not-modified profile, and all revisits and responses with status 304. A full
    response has status 200 and is not truncated. Returns ``record_id``, ``target_uri``, ``canonical_url``,
    ``warc_date``, the ``response_id`` and ``response_date`` of the latest full response that is strictly earlier, and:

    - ``outcome``: ``resolved``; ``no_earlier_response``, also used for a record without a usable URL or date;
      ``validator_mismatch``; or ``no_common_validator``;
    - ``validator``: the strongest of ``payload_digest``, ``etag`` and ``last-modified`` present in both records,
      which determines the outcome;
    - ``headers`` and ``payload`` of the reconstructed response, if it is resolved.

    Timestamp ties between responses are broken by the greatest record id, then by content hash. Duplicate responses
    count once, and duplicate revisits are all returned. Other columns are ignored, and empty input returns no rows.
    """
    warc_type = col("warc_type")
    status = col("status")
    matches_profile = (warc_type == "revisit") & col("profile").endswith(
        "/server-not-modified"
    )
    is_revisit = (
        matches_profile | warc_type.isin("revisit", "response") & (status == 304)
    ).eqNullSafe(True)
    is_full = (
        (warc_type == "response")
        & (status == 200)
        & ~col("truncated").eqNullSafe(True)
        & isnotnull("warc_date")
    )
    content_hash = xxhash64("target_uri", "payload_digest", "headers", "payload").alias(
        "content"
    )
    version = when(is_full, struct("warc_date", "record_id", content_hash))
    revisit = when(
        is_revisit, struct("record_id", "target_uri", "payload_digest", "headers")
    )

    captures = records.select(
        "target_uri",
        "warc_date",
        explode_variants([{"version": version, "revisit": revisit}]),
    )
    captures = captures.filter("version IS NOT NULL OR revisit IS NOT NULL")
    captures = stage(
        captures.withColumn("canonical_url", canonical_url(col("target_uri"))).drop(
            "target_uri"
        )
    )
    join_key = col("version").cast("string")
    revisits = stage(
        coalesce_small_output(
            _as_of(captures).filter("revisit IS NOT NULL")
        ).withColumn("response", join_key)
    )

    columns = {
        "response": version.cast("string"),
        "stored": struct("payload_digest", "headers", "payload"),
    }
    responses = first_per_key(
        records.filter(is_full).select(explode_variants([columns])),
        ["response"],
        ["response"],
    )
    return _freshen_responses(
        skew_aware_lookup(revisits, responses, "response"), permitted_headers
    )


def _as_of(captures: DataFrame) -> DataFrame:
    """Replace each ``version`` with the latest strictly earlier version of the same URL.

    A single URL may account for a third of all captures. To handle this skew, captures are range-partitioned by URL
    and time, and each URL's latest version is carried forward from preceding partitions. A unique row id breaks ties,
    so even many duplicates of one record are spread across partitions.
    """
    order = ["warc_date", isnull("revisit")]
    indexed = captures.withColumn("place", monotonically_increasing_id())
    partitioned = indexed.repartitionByRange(
        "canonical_url", *order, "place"
    ).withColumn("slice", spark_partition_id())
    partitioned = stage(coalesce_small_output(partitioned.drop("place")))
    keys = ["canonical_url", "slice"]

    prior_partitions = (
        Window.partitionBy("canonical_url")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = partitioned.groupBy(*keys).agg(
        F.max(F.max("version")).over(prior_partitions).alias("handed")
    )
    prior_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest = when(
        isnotnull("canonical_url"),
        greatest(F.max("version").over(prior_rows), col("handed")),
    )
    return (
        partitioned.join(carryover.dropna(), keys, "left")
        .withColumn("version", latest)
        .drop("slice", "handed")
    )


def _freshen_responses(
    joined: DataFrame, permitted_headers: Sequence[str]
) -> DataFrame:
    revisit = col("revisit")
    stored = col("stored")
    comparisons = (
        when(
            isnotnull(new == old),
            struct(lit(name).alias("name"), (new == old).alias("agrees")),
        )
        for (name, new), old in zip(
            _cache_validators(revisit).items(), _cache_validators(stored).values()
        )
    )
    compared = joined.withColumn("validator", coalesce(*comparisons))
    is_match = col("validator.agrees")
    outcome = (
        when(stored.isNull(), "no_earlier_response")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_common_validator")
    )
    header_updates = F.filter(
        revisit["headers"], lambda field: field["name"].isin(list(permitted_headers))
    )
    compared = compared.withColumn("updates", coalesce(header_updates, array()))
    unchanged_headers = F.filter(
        stored["headers"], lambda field: ~array_contains("updates.name", field["name"])
    )
    return compared.select(
        "revisit.record_id",
        "revisit.target_uri",
        "canonical_url",
        "warc_date",
        col("version.record_id").alias("response_id"),
        col("version.warc_date").alias("response_date"),
        outcome.alias("outcome"),
        col("validator.name").alias("validator"),
        when(is_match, concat(unchanged_headers, "updates")).alias("headers"),
        when(is_match, stored["payload"]).alias("payload"),
    )


def _cache_validators(capture: Column) -> dict[str, Column]:
    """Return the cache validators, strongest first. ETags use weak comparison, as for ``If-None-Match``."""
    return {
        "payload_digest": lower(capture["payload_digest"]),
        "etag": regexp_replace(header(capture["headers"], "etag"), "^W/", ""),
        "last-modified": header(capture["headers"], "last-modified"),
    }
