"""Helpers for running NumPy code over a DataFrame's text column in batches of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fallwatch
from fallwatch import files
from fallwatch.llm.arrays import balanced_slices
from fallwatch.llm.tables import unused_column_name
from fallwatch.llm.words import text_bytes
from fallwatch.session import new_scratch_path

Columns = Mapping[str, Any]

_SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 32


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors when it runs from a directory on the driver."""
    package_dir = Path(fallwatch.__file__).parent
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'package')}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)


def estimate_row_sizes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each text's byte length plus a fixed overhead, so null and empty rows also count towards batch size."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split an Arrow array of texts into lists of byte strings of about 2 MiB. A single text is never split."""
    return (
        text_bytes(texts[row_slice])
        for row_slice in balanced_slices(estimate_row_sizes(texts), _SLICE_BYTES)
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[list[bytes]], Columns],
    schema: str,
    source: str = "text",
) -> DataFrame:
    """Apply ``compute`` to the texts in ``source``, adding or replacing the columns that it returns.

    Only the texts are sent to Python, as bytes, so invalid UTF-8 cannot fail a task. Nulls are treated as empty.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(compute(chunk)), schema=arrow_schema)
            for chunk in text_slices(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    compute_udf = F.arrow_udf(compute_batch, spark_schema).asNondeterministic()
    result_col = unused_column_name(df, "computed")
    df = df.withColumn(result_col, compute_udf(F.col(source).cast("binary")))
    return df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)
