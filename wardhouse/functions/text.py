"""String cleaning and normalisation."""

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    ltrim,
    nullif,
    pandas_udf,
    regexp_replace,
    substring,
    transform,
    translate,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_start(text: Column) -> Column:
    """Strip leading Unicode whitespace."""
    return when(_starts_with_visible_ascii(text), text).otherwise(
        ltrim(text, lit(WHITE_SPACE))
    )


def trim_to_null(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; blank strings become null."""
    has_clean_end = substring(text.cast("binary"), -1, 1).between(lit(b"!"), lit(b"~"))
    return when(_starts_with_visible_ascii(text) & has_clean_end, text).otherwise(
        nullif(trim(text), lit(""))
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_headers(headers: Column) -> Column:
    """Turn an array of headings into stable names: ``' Révision-Note'`` gives ``revision_note``."""

    # Spark has no built-in Unicode normalisation, so this step uses a pandas UDF.
    @pandas_udf("array<string>")
    def decompose(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda names: [unicodedata.normalize("NFKD", name) for name in names],
            na_action="ignore",
        )

    def to_snake_case(name: Column) -> Column:
        ascii_name = lower(regexp_replace(name, r"\P{ASCII}+", ""))
        return btrim(regexp_replace(ascii_name, "[^a-z0-9]+", "_"), lit("_"))

    return transform(decompose(headers), to_snake_case)


def _starts_with_visible_ascii(text: Column) -> Column:
    """Check for a leading visible ASCII character. This fast path covers most values and is cheaper than trimming."""
    return text.between("!", "~")
