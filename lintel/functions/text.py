"""Normalization of category and place names. Trimming removes ASCII spaces only, not tabs or non-breaking spaces."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

# Word delimiters: ASCII whitespace and punctuation except ' ` and =.
_WORD_BREAKS = r"""\s!"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~"""
_WORD_OR_BREAK = f"[^{_WORD_BREAKS}]++[{_WORD_BREAKS}]*+|[{_WORD_BREAKS}]++"
# Fast path: most names are already title-cased, and detecting that is several times cheaper than rebuilding them.
_ALREADY_TITLE_CASE = r"\A(?:[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ']*+(?:[ ,.()-]++|\z))++\z"
_MAX_SUBSTRING_LENGTH = 2**31 - 1


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return trim_to_null(text).isNull()


def lower_case(text: Column | str) -> Column:
    """Trim and lowercase the text, returning null if it is blank."""
    return lower(trim_to_null(text))


def upper_case(text: Column | str) -> Column:
    """Trim and uppercase the text, returning null if it is blank."""
    return upper(trim_to_null(text))


def title_case(text: Column | str) -> Column:
    """Trim and title-case the text, returning null if it is blank.

    Unlike ``initcap``, this also treats punctuation as a word boundary: ``Saint-Orvenne``, ``O'belwyk (North)``.
    """
    trimmed = trim_to_null(text)
    words = regexp_extract_all(lower(trimmed), lit(_WORD_OR_BREAK), 0)
    capitalized = transform(
        words,
        lambda word: concat(
            upper(word.substr(1, 1)), word.substr(2, _MAX_SUBSTRING_LENGTH)
        ),
    )
    return when(trimmed.rlike(_ALREADY_TITLE_CASE), trimmed).otherwise(
        array_join(capitalized, "")
    )


def lookup_mapping(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text in ``mapping``, returning null if the key is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), text
    )


def replace_synonyms(text: Column, synonyms: Mapping[str, str]) -> Column:
    """Map the text to its canonical value in ``synonyms``, leaving unmapped values unchanged."""
    return coalesce(lookup_mapping(text, synonyms), text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, comma-separated in the given order, or null if there are none."""
    matching_names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(matching_names, lit(""))
