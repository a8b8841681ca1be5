"""Run a per-text Python function over a column inside Spark tasks, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

#: Texts handed to Python at once; long texts are passed on one by one.
ROWS_PER_SLICE = 500


def map_texts(df: DataFrame, keep: list[str], make: Callable[[], Callable[[str], tuple]],
              fields: str, text: str = "text") -> DataFrame:
    """``keep`` columns of ``df`` plus the values computed from each row's text.

    ``make`` is called once per task and returns the function applied to every
    text (NULL counts as empty); ``fields`` is the schema of what it returns.
    No shuffle, and memory is bounded by one Arrow batch.
    """
    source = df.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    added: StructType = _parse_datatype_string(fields)
    schema = StructType(source.schema.fields[:-1] + added.fields)
    kinds = [to_arrow_type(f.dataType) for f in added.fields]
    names = schema.names

    def run(batches):
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_SLICE):
                part = batch.slice(start, ROWS_PER_SLICE)
                values = [compute(x.as_py()) for x in part.column(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    part.columns[:-1] + [pa.array(c, k) for c, k in zip(zip(*values), kinds)], names)

    return source.mapInArrow(run, schema)
