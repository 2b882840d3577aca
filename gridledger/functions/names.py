"""Normalize team names for matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(name: Column) -> Column:
    """Normalize a name to lowercase letters and digits, removing accents, punctuation and whitespace."""

    # Spark has no built-in Unicode normalization.
    @F.arrow_udf("string")
    def normalize_nfkd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFKD")

    return F.regexp_replace(F.lower(normalize_nfkd(name)), r"[^\p{L}\p{Nd}]", "")
