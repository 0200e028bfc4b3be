"""Helpers for referencing, adding and computing columns without colliding with the caller's columns."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quartermill.llm.ragged import batches

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    Using a generator makes Spark evaluate the struct once, however often later projections and filters use its fields.
    """
    fields = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), func)[0]


def make_batch_udf(
    kernel: Kernel, schema_ddl: str, batch_size: int = 4 << 20
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps non-null strings or arrays to a struct with the given schema.

    The kernel receives an Arrow array of at most ``batch_size`` bytes or elements, or a single larger value, and
    returns one array per field. This bounds its memory use regardless of how many rows Spark sends at once.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in input_batches:
            for results in map(kernel, batches(values, batch_size)):
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, arrow_fields, strict=True)
                ]
                pa.default_memory_pool().release_unused()
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(apply_kernel, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about one kernel batch, unless the session already sets a limit.

    With Spark's default of 64 MB, the JVM and Python buffers use more off-heap memory than the computation itself.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, "4000000")
