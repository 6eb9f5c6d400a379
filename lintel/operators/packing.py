"""Pack many short string columns into one to reduce row size during sorts and shuffles.

Spark uses eight bytes per column in each row and pads every string to a multiple of eight bytes. For short strings,
this overhead exceeds the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, replace, split, when

_PACKED_COLUMN = "_packed"
# The null marker sorts before the field terminator, which sorts before any character, escaped or not.
_NULL, _END, _ESCAPE = "\x00", "\x01", "\x02"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}2", _END: f"{_ESCAPE}1", _NULL: f"{_ESCAPE}0"}


def pack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the string ``columns`` with one leading column that keeps their left-to-right sort order, nulls first."""
    packed = concat_ws(_END, *(_escape_field(col(name)) for name in columns), lit(""))
    return df.select(packed.alias(_PACKED_COLUMN), "*").drop(*columns)


def unpack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the ``columns`` packed by ``pack_texts``."""
    unpacked = {
        name: _unescape_field(col(_PACKED_COLUMN)[i]) for i, name in enumerate(columns)
    }
    return (
        df.withColumn(_PACKED_COLUMN, split(_PACKED_COLUMN, _END))
        .withColumns(unpacked)
        .drop(_PACKED_COLUMN)
    )


def _escape_field(text: Column) -> Column:
    for character, escaped in _ESCAPE_SEQUENCES.items():
        text = replace(text, lit(character), lit(escaped))
    return coalesce(text, lit(_NULL))


def _unescape_field(field: Column) -> Column:
    text = field
    for character, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        text = replace(text, lit(escaped), lit(character))
    return when(field != _NULL, text)
