"""Lazy access to the layers of one warehouse run built from raw tables."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.gold import build_gold
from quarry.plans.silver import build_silver
from quarry.session import RunSettings
from quarry.sources.tables import read_raw


class Layers:
    """Raw, silver and gold tables of one run over the raw tables in ``base_dir``.

    Every table is read or planned on first use, so a job needs only the raw tables that it
    works on, and only jobs that use gold pay for numbering the dimensions.
    """

    def __init__(self, spark: SparkSession, base_dir: str, run: RunSettings | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.run = run or RunSettings()
        self.raw: Mapping[str, DataFrame] = read_raw(spark, base_dir)
        self.silver: Mapping[str, DataFrame] = build_silver(self.raw, self.run)

    @functools.cached_property
    def gold(self) -> dict[str, DataFrame]:
        return build_gold(self.silver)
