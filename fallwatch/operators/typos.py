"""Fuzzy join that finds every pair of strings within a Levenshtein distance of one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings up to this length get one signature per character. Longer ones get this many, using wider segments.
_MAX_SIGNATURES = 64


def _with_signatures(df: DataFrame, text_col: str, length: Column) -> DataFrame:
    """Emit one row per segment of a string of ``length``, hashing the prefix and suffix of ``text_col`` around it."""
    with_length = df.withColumn("_length", length).filter("_length >= 0")
    size = F.col("_length").cast("bigint")
    num_segments = F.greatest(F.least(size, F.lit(_MAX_SIGNATURES)), F.lit(1))
    segment = F.col("_gap")
    prefix_len = F.floor(size * segment / num_segments)
    suffix_len = size - F.floor(size * (segment + 1) / num_segments)
    signature = F.xxhash64(
        size,
        segment,
        F.left(text_col, prefix_len.cast("int")),
        F.right(text_col, suffix_len.cast("int")),
    )
    exploded = with_length.withColumn(
        "_gap", F.explode(F.sequence(F.lit(0), num_segments - 1))
    )
    return exploded.select(*df.columns, signature.alias("_signature"))


def fuzzy_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return all pairs that differ by at most one inserted, deleted or substituted code point, with ``distance``.

    Matching strings have the same prefix and suffix around some segment, so they share a signature, which
    serves as the blocking key. Strings that only share a domain or a name are never compared. Both inputs
    should be deduplicated on their text column.
    """
    candidate_lengths = F.explode(
        F.sequence(F.length(left_col) - 1, F.length(left_col) + 1)
    )
    # Force a sort-merge join: size estimates ignore the signature fan-out and could wrongly trigger a broadcast.
    candidates = _with_signatures(left, left_col, candidate_lengths).join(
        _with_signatures(right, right_col, F.length(right_col)).hint("merge"),
        "_signature",
    )
    distinct_pairs = candidates.drop("_signature").distinct()
    return distinct_pairs.withColumn(
        "distance", F.levenshtein(left_col, right_col, 1)
    ).filter("distance >= 0")
