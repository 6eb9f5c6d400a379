"""Range checks for filtering out implausible rows or reporting which bounds a row violates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from lintel.functions.text import concat_matching_names


@dataclass(frozen=True)
class Bound:
    """The valid range of a column. Omitted limits are not enforced. Null is never allowed."""

    at_least: object = None
    at_most: object = None
    above: object = None

    def allows(self, value: Column) -> Column:
        """Return whether the value satisfies every limit. The result is never null."""
        allowed = value.isNotNull()
        if self.at_least is not None:
            allowed &= value >= self.at_least
        if self.at_most is not None:
            allowed &= value <= self.at_most
        if self.above is not None:
            allowed &= value > self.above
        return allowed


def within_bounds(bounds: Mapping[str, Bound]) -> Column:
    """Return whether every column is within its bound. The result is never null."""
    return reduce(and_, (bound.allows(col(name)) for name, bound in bounds.items()))


def violated_bounds(bounds: Mapping[str, Bound]) -> Column:
    """Return the comma-separated names of the out-of-range columns, or null if there are none."""
    return concat_matching_names(
        {name: ~bound.allows(col(name)) for name, bound in bounds.items()}
    )
