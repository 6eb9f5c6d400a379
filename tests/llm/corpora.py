"""Small synthetic text corpora for tests."""

import random

import pyarrow.parquet as pq

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "score",
    "words",
    "copies",
    "present",
    "fingerprint",
    "hash",
    "start",
    "_salt",
    "col",
)


def generate_text(seed, num_words=200, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, generate_text(1), "a"),
    (1, generate_text(1), "a"),
    (1, generate_text(2), "b"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\r\n", "b"),
    (5, generate_text(5, 70_000), "a"),
    (6, "Één  wóórd\u00a0met 😀 <|endoftext|>\n\nÉÉN", "é"),
    (None, generate_text(7), None),
    (None, None, None),
    (-8, "x" * 20_000, "b"),
    (9, generate_text(1), "b"),
]


def documents(spark, rows):
    """Build a documents DataFrame from strings (assigned IDs from 0) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(rows):
    return rows.selectExpr(
        "*",
        *(
            f"'kept' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        ),
    )


def make_edge_case_documents(spark):
    """Build documents with nulls in every column, empty and long texts, duplicate rows and IDs, and name collisions."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
