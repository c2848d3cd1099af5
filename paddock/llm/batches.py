"""Add computed columns to a table in small Arrow batches.

The functions here carry the part of an operator that looks at one text at a
time; everything across rows (joins, counts, grouping) stays in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS = 256


def add_columns(df: DataFrame, inputs: list[str], added: str,
                start: Callable[[], Callable[..., Iterable]]) -> DataFrame:
    """``df`` with the columns that the DDL text ``added`` names.

    ``start`` runs once per task and returns a function from one value of each
    input column to a tuple of the added values.  Input columns whose names
    clash with an added one are replaced.  At most ``ROWS`` rows are held as
    Python values at a time, so memory does not depend on the partition size.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in df.columns if c.lower() not in taken]
    carried = list(dict.fromkeys(kept + inputs))
    schema = StructType([df.schema[c] for c in kept] + list(new))
    names, types = [f.name for f in schema], [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                values = [compute(*row) for row in zip(*(part.column(c).to_pylist() for c in inputs))]
                made = [pa.array(column, kind) for column, kind in zip(zip(*values), types)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, names=names)

    return df.select(*(df[c] for c in carried)).mapInArrow(run, schema)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
