"""Read the six raw extract tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from quarry.schemas import BRONZE, TABLE_ORDER, conform


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` and conform it to the raw layout of ``name``.

    Only the declared columns are read, so Parquet column pruning applies.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return conform(df, BRONZE[name]) if name in BRONZE else df


class LazyTables(Mapping[str, DataFrame]):
    """Tables by name, each made when it is first asked for."""

    def __init__(self, names: Iterable[str], make: Callable[[str], DataFrame]):
        self._names, self._make, self._made = list(names), make, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._made:
            self._made[name] = self._make(name)
        return self._made[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_raw(spark: SparkSession, base_dir: str) -> Mapping[str, DataFrame]:
    """The six raw tables by name; only those that are used need to exist."""
    return LazyTables(TABLE_ORDER, lambda name: read_table(spark, base_dir, name))
