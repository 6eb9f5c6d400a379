"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except the last returns unmodified rows of ``docs``, including any extra columns. Null text is
treated as empty, IDs may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.llm.corpus import read_table
from lintel.llm.decontamination import drop_contaminated
from lintel.llm.mixing import mix_sources
from lintel.llm.simhash import drop_near_duplicates
from lintel.llm.token_files import round_trip_token_files
from lintel.llm.toxicity import corpus_toxicity_model, drop_toxic
from lintel.sources.scratch import create_scratch_folder, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the corpus and its confirmed toxic documents."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their ID."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, read them back, and return each document's location, length and checksum."""
    return round_trip_token_files(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_ids", token_ids),
]


def run_corpus_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage except the last on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES[:-1]:
        path = create_scratch_folder(spark, stage_name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.mode("append").parquet(path)
        docs = spark.read.parquet(path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on ``documents``. Token files are kept in scratch space for the lifetime of the session."""
    _, last_stage = STAGES[-1]
    return last_stage(spark, run_corpus_pipeline(spark, sf_dir), sf_dir)
