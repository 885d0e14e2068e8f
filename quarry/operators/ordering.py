"""Sort specifications that can be turned into window orders or struct keys.

A spec is a list of ``(column, direction)`` pairs where direction is one of
``asc_nulls_last``, ``asc_nulls_first``, ``desc_nulls_first`` and
``desc_nulls_last``. The same spec drives a window ``orderBy`` and a
struct ranking key whose natural ascending order equals the spec, which lets
"first row per key" run as a partial (map-side combined) aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Direction = str
OrderSpec = Sequence[tuple[str, Direction]]

_DIRECTIONS = {"asc_nulls_last", "asc_nulls_first", "desc_nulls_first", "desc_nulls_last"}


def sort_columns(spec: OrderSpec) -> list[Column]:
    """The spec as Spark sort expressions."""
    out = []
    for name, direction in spec:
        if direction not in _DIRECTIONS:
            raise ValueError(f"unknown sort direction {direction!r}")
        out.append(getattr(F.col(name), direction)())
    return out


def _negated(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c).cast("bigint")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return -c.cast("decimal(20,0)")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported")


def ranking_key(df: DataFrame, spec: OrderSpec) -> Column:
    """A struct whose ascending order (Spark's struct ordering) equals ``spec``.

    Each column contributes a NULL flag followed by the value (negated for
    descending directions), so NULL placement never depends on how Spark
    orders NULL fields inside structs.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, (name, direction) in enumerate(spec):
        c = F.col(name)
        nulls_first = direction.endswith("nulls_first")
        flag = c.isNotNull() if nulls_first else c.isNull()
        value = c if direction.startswith("asc") else _negated(c, types[name])
        fields += [flag.alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*fields)
