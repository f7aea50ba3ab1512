"""Run a plain Python function over the rows of a DataFrame in small Arrow steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def column(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def append_columns(df: DataFrame, inputs: Sequence[str], start: Callable[[], Callable], fields: Sequence[StructField],
                   keep: Sequence[str] | None = None, rows_per_step: int = 256) -> DataFrame:
    """``df`` with columns that a Python function computes from ``inputs``.

    ``start`` is called once in each task and returns the function; that gets
    one Arrow array per input for at most ``rows_per_step`` rows and returns one
    list or array per new field. ``keep`` names the columns to carry along (all
    by default). A new field replaces a column of the same name.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*[column(c) for c in kept], *[column(c).alias(f"__input_{i}") for i, c in enumerate(inputs)])
    types = to_arrow_schema(StructType(list(fields)))
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first in range(0, batch.num_rows, rows_per_step):
                part = batch.slice(first, rows_per_step)
                made = compute(*part.columns[width:])
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, t.type) for x, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *arrays], names=[*kept, *types.names])

    return source.mapInArrow(run, StructType([*source.schema.fields[:width], *fields]))
