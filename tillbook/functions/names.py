"""Normalization and fuzzy matching of manually entered product names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Normalize a name to Unicode NFKC, lowercase it, and collapse and trim whitespace."""

    # Spark has no Unicode normalization. The UDF is nested so that it is pickled by value for the executors.
    @F.pandas_udf("string")
    def normalize_and_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.lower()

    return F.trim(
        F.regexp_replace(normalize_and_lowercase(name), r"\p{IsWhite_Space}+", " ")
    )


def wildcard_slots(name: Column) -> Column:
    """Return all positions for one wildcard: even slots insert at a code point boundary, odd slots substitute."""
    return F.sequence(F.lit(0), 2 * F.length(name))


def wildcard_key(name: Column, slot: Column) -> list[Column]:
    """Return a 128-bit hash, as two columns, of the prefix and suffix around the wildcard.

    Two names share a key if and only if their edit distance is at most one.
    """
    prefix = F.left(name, F.shiftright(slot, 1))
    suffix = F.substr(name, F.shiftright(slot + 1, 1) + 1)
    return [
        F.xxhash64(prefix, suffix).alias("key_high"),
        F.xxhash64(F.lit(1), suffix, prefix).alias("key_low"),
    ]
