"""Global ordinals without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
:func:`global_ordinal` ranks rows by the given order with the same
range-partitioned numbering that timelines use, under a constant key, so the
work is spread over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbandit.operators.timelines import number_timelines


def global_ordinal(df: DataFrame, order: list[Column | str], out: str = "ordinal",
                   group: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based rank of each row by ``order`` (within ``group`` if given).

    ``order`` entries may be expressions; use ``-col`` or a negated key for
    descending order.  The order should be a total order over the rows for a
    deterministic result.
    """
    names = []
    tmp = df
    for i, c in enumerate(order):
        name = f"_ord{i}"
        tmp = tmp.withColumn(name, F.col(c) if isinstance(c, str) else c)
        names.append(name)
    key = group
    if key is None:
        key = "_ordkey"
        tmp = tmp.withColumn(key, F.lit(0))
    res = number_timelines(tmp, key, names, out=out, out_type="bigint" if group is None else "int")
    res = res.drop(*names)
    if group is None:
        res = res.drop(key)
    return res
