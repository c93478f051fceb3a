"""Column expressions for risk scores, which are 32-bit floats that may be NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Significant digits needed to round-trip any value of each floating-point type.
_SIGNIFICANT_DIGITS = {"float": 9, "double": 17}


def is_finite(score: Column) -> Column:
    """Return false for NaN (which Spark orders above infinity) and both infinities, and null for null input."""
    return F.abs(score) < float("inf")


def format_score(score: Column, dtype: str = "float") -> Column:
    """Format a score as the shortest string that round-trips, such as 7.0, -1.4, 1.0E10 or NaN.

    Before version 19, Java prints extra digits in scientific notation (2.0E11 as 1.99999996E11),
    so those scores are reformatted with the minimum precision needed.
    """
    default_text = score.cast("string")
    candidates = F.array(
        *(
            F.format_string(f"%.{precision}E", score)
            for precision in range(1, _SIGNIFICANT_DIGITS[dtype])
        )
    )
    shortest = F.try_element_at(
        candidates,
        F.array_position(candidates.cast(f"array<{dtype}>"), score).cast("int"),
    )
    return F.when(
        default_text.contains("E"), F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    ).otherwise(default_text)
