"""Parse JSON payloads into columns.

Spark's parser reads each payload once. It deviates from the payload rules in three ways, and only potentially
affected fields are re-extracted from the raw JSON:

- It reformats numbers, arrays and objects found in a string field.
- For a duplicate key, it keeps the earlier value if the later one has the wrong type.
- It accepts infinity literals other than ``"Infinity"`` and ``"-Infinity"``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from fallwatch.functions.json_text import extract_raw_field, extract_raw_items
from fallwatch.functions.payload import is_json_object

_CORRUPT_RECORD_COLUMN = "_flawed_text"

# Matches the start of the parser's output for non-string JSON values other than integers and booleans.
_REFORMATTED_PATTERN = r"\A(?:[\[{]|-?\d+\.\d|-?0\z|\W{0,2}Infinity)"
# Valid prefixes for each non-string type. An empty string means the raw value could not be extracted.
_VALID_TYPE_PATTERNS = {
    FloatType: r'\A(?:[-+\dNI]|"(?:NaN|-?Infinity)"|\z)',
    BooleanType: r"\A(?:[tf]|\z)",
    ArrayType: r"\A(?:\[|\z)",
}
# Matches values that the parser does not reformat.
_PLAIN_VALUE_PATTERN = (
    r'(?:"|null|(?:-?(?:0|[1-9]\d{0,6})\.(?:0|\d{0,2}[1-9])|-?[1-9]\d*+|0)\s*[,}])'
)


def with_json_fields(
    df: DataFrame, payload: Column, schema: StructType, *, exact_lists: bool = False
) -> DataFrame:
    """Add a JSON object's fields as columns. Invalid fields are null, as are all fields of a non-object payload.

    String fields preserve the raw text of non-string JSON values. Inside arrays this requires ``exact_lists``,
    which costs an extra search of each payload.
    """
    if all(field.dataType == StringType() for field in schema):
        parsed = _flatten_struct(df, F.from_json(payload, schema))
    else:
        parse_schema = StructType(
            [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        )
        parsed = _flatten_struct(
            df,
            F.from_json(
                payload,
                parse_schema,
                {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
            ),
        )
    fields = {
        field.name: _parse_field_strictly(field, payload, exact_lists)
        for field in schema
    }
    if len(schema) > 1 and any(
        isinstance(field.dataType, ArrayType) for field in schema
    ):
        # Spark treats a syntax error inside an array as a field-level error and keeps the preceding fields,
        # so revalidate the whole payload for the few records it flags as corrupt.
        parsed = parsed.withColumn(
            "_is_object",
            F.col(_CORRUPT_RECORD_COLUMN).isNull()
            | is_json_object(F.col(_CORRUPT_RECORD_COLUMN)),
        )
        fields = {
            name: F.when(F.col("_is_object"), value) for name, value in fields.items()
        }
    return parsed.withColumns(fields).drop(_CORRUPT_RECORD_COLUMN, "_is_object")


def _flatten_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields using a single-row generator, which Catalyst cannot inline into downstream filters."""
    return df.select("*", F.inline(F.array(struct_col)))


def _parse_field_strictly(
    field: StructField, payload: Column, exact_lists: bool
) -> Column:
    value = F.col(field.name)
    raw_json = extract_raw_field(payload, field.name)
    data_type = field.dataType
    if data_type == StringType():
        return _restore_raw_json(value, raw_json, data_type)
    needs_type_check = F.col(_CORRUPT_RECORD_COLUMN).isNotNull() & value.isNotNull()
    if data_type == FloatType():
        needs_type_check |= F.abs(value) == float("inf")
    elif exact_lists and isinstance(data_type, ArrayType):
        value = F.when(
            _may_be_reformatted(payload, field),
            _restore_raw_json(value, raw_json, data_type),
        ).otherwise(value)
    return F.when(
        needs_type_check & ~raw_json.rlike(_VALID_TYPE_PATTERNS[type(data_type)]), None
    ).otherwise(value)


def _may_be_reformatted(payload: Column, field: StructField) -> Column:
    element_type = field.dataType.elementType
    has_items = F.size(field.name) > 0
    if isinstance(element_type, StructType):
        return has_items & payload.rlike(
            rf'"(?:{"|".join(element_type.names)})"\s*:\s*+(?!{_PLAIN_VALUE_PATTERN})'
        )
    return has_items


def _restore_raw_json(value: Column, raw_json: Column, data_type: DataType) -> Column:
    """Restore the original text of non-string JSON values in a parsed string, or an array or struct of strings."""
    if isinstance(data_type, ArrayType):
        return F.zip_with(
            value,
            extract_raw_items(raw_json),
            lambda item, raw_item: _restore_raw_json(
                item, raw_item, data_type.elementType
            ),
        )
    if isinstance(data_type, StructType):
        fields = (
            _restore_raw_json(
                value[f.name], extract_raw_field(raw_json, f.name), f.dataType
            ).alias(f.name)
            for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.when(
        value.rlike(_REFORMATTED_PATTERN) & raw_json.rlike(r"""\A[^"']"""), raw_json
    ).otherwise(value)
