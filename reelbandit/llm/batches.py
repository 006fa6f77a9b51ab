"""Row-wise text work in Python workers, fed and returned as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelbandit.session import ship_package


def add_columns(df: DataFrame, text: str, schema: str, compute: Callable[[list[bytes]], list], rows: int = 512) -> DataFrame:
    """``df`` plus the columns of ``schema``, computed from the UTF-8 bytes of column ``text``.

    ``compute`` gets the texts of up to ``rows`` rows (null as empty) and
    returns one list or Arrow array per new column.  A column of ``df`` that
    has the name of a new one is replaced.
    """
    ship_package(df.sparkSession)
    added = T.StructType.fromDDL(schema)
    kept = [f for f in df.schema.fields if f.name.lower() not in {a.name.lower() for a in added.fields}]
    out = T.StructType(kept + added.fields)
    places = [df.schema.fields.index(f) for f in kept]
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                texts = [t or b"" for t in part.column(at).cast(pa.binary()).to_pylist()]
                new = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(compute(texts), types)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in places] + new,
                                                 names=[f.name for f in out.fields])

    return df.mapInArrow(run, out)
