"""Text normalisation and tokenisation.

Spark SQL has no Unicode normalisation function, so NFKC runs as one small
Arrow-batched pandas UDF; everything after it (lower-casing, tokenising,
counting) stays JVM-side.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD_PATTERN = r"[\p{L}\p{N}]+"
KEYWORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
HANDLE_CHARS = r"\p{L}\p{N}_"

NFKC_SQL_NAME = "postwave_nfkc"

# Ship this module's UDF bodies by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfkc(value):
    if value is None:
        return None
    if value.isascii():
        return value
    return unicodedata.normalize("NFKC", value)


@F.pandas_udf(StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """NFKC-normalise each text; nulls stay null."""
    return texts.map(_nfkc)


def register_text_functions(spark: SparkSession) -> None:
    """Make the normaliser callable from SQL as ``postwave_nfkc``."""
    spark.udf.register(NFKC_SQL_NAME, nfkc)


def normalise(c: Column) -> Column:
    """NFKC-normalised, lower-cased text."""
    return F.lower(nfkc(c))


def normalise_sql(expr: str) -> str:
    return f"lower({NFKC_SQL_NAME}({expr}))"


def words(norm: Column) -> Column:
    """Maximal runs of letters and digits."""
    return F.regexp_extract_all(norm, F.lit(WORD_PATTERN), 0)


def clean_text(norm: Column) -> Column:
    """Normalised text with zero-width characters removed and white space collapsed."""
    no_zw = F.regexp_replace(norm, r"[\u200B-\u200D\uFEFF]", "")
    return F.trim(F.regexp_replace(no_zw, r"(?U)\s+", " "))


def tagged_terms(norm: Column, sigil: str) -> Column:
    """Hashtags (``#``) or mentions (``@``) of a normalised text, without the sigil.

    The sigil must start the text or follow a character that is not a letter,
    digit or underscore; the tag is the maximal run of those characters after it.
    """
    pattern = f"(?:^|[^{HANDLE_CHARS}]){sigil}([{HANDLE_CHARS}]+)"
    return F.regexp_extract_all(norm, F.lit(pattern), 1)
