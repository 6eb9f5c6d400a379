"""Tests for CSV parsing. All inputs are synthetic, and some are deliberately malformed."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from lintel.functions.csv_text import header_names, split_fields, split_records, unquote
from tests.helpers import evaluate

TABLES = st.lists(
    st.lists(st.text('ab ,"\né', max_size=5), min_size=1, max_size=4), max_size=4
)


def parse(content):
    return transform(
        split_records(content), lambda record: transform(split_fields(record), unquote)
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(TABLES, min_size=40, max_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_round_trips_csv_writer_output(spark, tables, quoting):
    cases = {}
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(table)
        cases[buffer.getvalue()] = table
    assert evaluate(spark, parse, cases) == cases


def test_handles_line_endings_bom_and_empty_lines(spark):
    cases = {
        "\ufeffa,b\r\n\r\n1,\r  \n\n": [["a", "b"], ["1", ""], ["  "]],
        '"x\r\n\r\ny"': [["x\n\ny"]],
        "\n": [],
    }
    assert evaluate(spark, parse, cases) == cases


def test_treats_unmatched_quotes_as_literals(spark):
    cases = {
        '5" pipe,b\nc': [['5" pipe', "b"], ["c"]],
        'a,"never closed\nb,c': [["a", '"never closed'], ["b", "c"]],
    }
    assert evaluate(spark, parse, cases) == cases


def test_parses_long_quoted_field_without_truncation(spark):
    value = 'said "no",\n' * 50_000
    content = '"' + value.replace('"', '""') + '",end'
    assert evaluate(spark, parse, [content]) == {content: [[value, "end"]]}


def test_header_names_normalizes_case_quotes_and_surrounding_whitespace(spark):
    cases = {
        ' listing_id\t,"City ", "price",,two words': [
            "LISTING_ID",
            "CITY",
            "PRICE",
            "",
            "TWO WORDS",
        ]
    }
    assert evaluate(spark, header_names, cases) == cases
