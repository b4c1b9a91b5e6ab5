"""Post ids arrive as decimal text; these helpers read them as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed id is 1 to 19 ASCII digits that also fits in a signed bigint.
ID_PATTERN = r"^[0-9]{1,19}\z"


def parse_id(c: Column) -> Column:
    """The id as a bigint, or null when it is not 1-19 ASCII digits within range."""
    return F.when(c.rlike(ID_PATTERN), c.try_cast("bigint"))


def valid_id(c: Column) -> Column:
    """True exactly when :func:`parse_id` gives a number."""
    return F.coalesce(parse_id(c).isNotNull(), F.lit(False))


def edit_chain_key(history: Column, id_col: Column) -> Column:
    """Smallest numeric entry of an edit history, shared by all versions of a post.

    Entries that are not valid ids are ignored; a null, empty or all-invalid
    history falls back to the id itself.
    """
    numeric = F.transform(history, lambda x: parse_id(x))
    return F.coalesce(F.array_min(numeric), parse_id(id_col))
