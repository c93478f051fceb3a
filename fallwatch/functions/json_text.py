"""Extract the raw text of values from valid JSON, which Spark's parser does not preserve."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions cannot recurse, so the pattern for a value is unrolled to this many levels of nesting.
MAX_DEPTH = 20

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NESTED_PATTERN = (
    rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING_PATTERN}|' * MAX_DEPTH
    + "(?!)"
    + r")*+[\]}]" * MAX_DEPTH
)
_VALUE_PATTERN = rf'(?>{_STRING_PATTERN}|{_NESTED_PATTERN}|[^\s,\[\]{{}}"]++)'


def _name_pattern(name: str) -> str:
    """Build a regex that matches a quoted field name, allowing a Unicode escape for any character."""
    return '"' + "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name) + '"'


def extract_raw_field(text: Column, name: str) -> Column:
    """Extract the last raw value of a top-level field, or an empty string if it is missing or nesting is too deep."""
    pattern = rf"\A\s*\{{(?:\s*(?:{_name_pattern(name)}\s*:\s*({_VALUE_PATTERN})|{_STRING_PATTERN}\s*:\s*{_VALUE_PATTERN})\s*,?)*+\}}"
    return F.regexp_extract(text, pattern, 1)


def extract_raw_items(text: Column) -> Column:
    """Extract the raw text of each element of a JSON array."""
    return F.regexp_extract_all(text, F.lit(rf"\G\s*[\[,]\s*({_VALUE_PATTERN})"), 1)
