"""Stored layers: all-or-nothing publication of a set of tables.

A table of a layer lives under ``{root}/{layer}/{table}``, one folder
``run_id=...`` per run that wrote it. A refresh writes all its tables first;
only when they are complete does it add one row to the layer's commit log
(``_commits``), which makes them current together. Tables that a refresh
doesn't write keep their current run. A failed or stopped refresh leaves no
commit row, so the previous runs stay current, and a rerun writes a new run.
Each commit has a folder of its own, so commits can't disturb one another,
and readers never write. Everything is plain Parquet and JSON written by
Spark, so it works on any file system the cluster shares.

Published tables are also readable by name: ``{layer}.{table}`` is a view that
looks up the current run in the commit log whenever it is read. The one
commit row therefore switches all names of a refresh at once.

``Warehouse.clean`` removes superseded and failed runs. It only ever deletes
what the same object wrote, so a job can't remove another one's data.
"""

from __future__ import annotations

import dataclasses
import decimal
import datetime as _dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.schemas import enforce_widths
from quarry.session import warehouse_dir

LAYERS = ("bronze", "silver", "gold")

COMMIT_SCHEMA = "run_id string, committed_at string, tables string"
#: ``table_name`` of the audit row that covers a whole layer write.
LAYER_ROW = "*"
#: ``error_code`` of the audit row of a table that was not reached because an earlier layer failed.
NOT_REACHED = "NOT_REACHED"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("seconds", T.DecimalType(12, 3)),
        T.StructField("error_code", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)


@dataclasses.dataclass
class AuditRow:
    run_id: str
    layer: str
    table_name: str
    rows_written: int | None
    seconds: float
    error_code: str | None = None
    error_message: str | None = None


class LayerWriteError(RuntimeError):
    """A table of a layer failed to write; the layer was not published."""

    def __init__(self, layer: str, table: str, cause: BaseException, audit: list[AuditRow]):
        super().__init__(f"{layer}.{table} failed: {cause}")
        self.layer, self.table, self.cause, self.audit = layer, table, cause, audit


def new_run_id() -> str:
    return _dt.datetime.now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _error_code(exc: BaseException) -> str:
    if isinstance(exc, PySparkException):
        return exc.getCondition() or exc.getSqlState() or type(exc).__name__
    return type(exc).__name__


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet files below ``path``; streams keep a folder per micro-batch there."""
    return spark.read.option("recursiveFileLookup", True).parquet(path)


class Warehouse:
    """The stored bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Every ``(layer, run_id, table)`` that this object wrote, and whether it is
        #: "unfinished", "complete" or "failed".
        self._written: dict[tuple[str, str, str], str] = {}

    @classmethod
    def shared(cls, spark: SparkSession, name: str = "warehouse") -> Warehouse:
        """The warehouse named ``name`` in the cluster's warehouse folder."""
        return cls(spark, f"{warehouse_dir(spark)}/quarry/{name}")

    # -- layout -----------------------------------------------------------

    def run_path(self, layer: str, run_id: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/run_id={run_id}"

    def create_layers(self, layers=LAYERS) -> None:
        """Create one catalog namespace per layer if it does not exist yet."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}/_catalog'")

    def define_layer(self, layer: str, schemas: Mapping[str, T.StructType]) -> str:
        """Publish empty typed tables for ``layer`` (what readers see before the first load)."""
        empty = {name: self.spark.createDataFrame([], schema) for name, schema in schemas.items()}
        run_id, _ = self.write_layer(layer, empty)
        return run_id

    # -- writing ------------------------------------------------------------

    def write_layer(
        self,
        layer: str,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        run_id: str | None = None,
        check_widths: bool = False,
        parallelism: int = 4,
        publish: bool = True,
        parts: Mapping[str, str] | None = None,
    ) -> tuple[str, list[AuditRow]]:
        """Write every table, then publish them with one commit row (unless ``publish`` is off).

        Tables are written as concurrent Spark jobs (up to ``parallelism`` at
        a time), so small tables do not leave the cluster idle; a value may
        be a function that builds the DataFrame, so that build errors are
        recorded against the table too. If any table fails nothing is
        published and :class:`LayerWriteError` carries the audit rows, in
        table order. ``parts`` names the whole-number column by which a table
        is stored in parts that can be replaced alone (see :meth:`read_parts`).
        """
        run_id = run_id or new_run_id()
        parts = parts or {}
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"

        def write_one(name: str) -> AuditRow:
            source = tables[name]
            started = time.perf_counter()
            self._written[layer, run_id, name] = "unfinished"
            try:
                df = source() if callable(source) else source
                if check_widths:
                    df = enforce_widths(df)
                by = [parts[name]] if name in parts else []
                if by:
                    df = df.hint("rebalance", *by)  # few files per part; large parts are split
                obs = Observation(f"{layer}_{name}_{run_id}".replace("-", "_"))
                writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").partitionBy(*by)
                writer.parquet(self.run_path(layer, run_id, name), compression=codec)
                rows = int(obs.get["rows"])
            except Exception as exc:
                return AuditRow(
                    run_id, layer, name, None, time.perf_counter() - started, _error_code(exc), str(exc)
                )
            return AuditRow(run_id, layer, name, rows, time.perf_counter() - started)

        names = list(tables)
        layer_started = time.perf_counter()
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
            audit = list(pool.map(write_one, names))
        failed = [row for row in audit if row.error_code is not None]
        self._written |= {(layer, run_id, name): "failed" if failed else "complete" for name in names}
        if failed:
            audit.append(
                AuditRow(run_id, layer, LAYER_ROW, None, time.perf_counter() - layer_started,
                         failed[0].error_code, f"{failed[0].table_name} failed")
            )
            raise LayerWriteError(layer, failed[0].table_name, RuntimeError(failed[0].error_message), audit)
        if publish:
            self.publish(layer, run_id, names, parts)
        total = sum(row.rows_written or 0 for row in audit)
        audit.append(AuditRow(run_id, layer, LAYER_ROW, total, time.perf_counter() - layer_started))
        return run_id, audit

    def publish(self, layer: str, run_id: str, tables: list[str], parts: Mapping[str, str] | None = None) -> None:
        """Make a run's ``tables`` current, all at once, and readable by name."""
        parts = parts or {}
        self.commit(layer, run_id, tables)
        self.register(layer, [name for name in tables if name not in parts])
        for name, column in parts.items():
            self._define_view(layer, name, self._parts_query(layer, name, column))

    def commit(self, layer: str, run_id: str, tables: list[str]) -> None:
        """Add the row to the layer's commit log that makes a run's ``tables`` current."""
        now = _dt.datetime.now(_dt.UTC).isoformat(timespec="microseconds")
        row = self.spark.createDataFrame([(run_id, now, ",".join(tables))], COMMIT_SCHEMA)
        row.coalesce(1).write.json(f"{self.root}/{layer}/_commits/commit=c-{new_run_id()}")

    def register(self, layer: str, tables: list[str]) -> None:
        """Have ``{layer}.{table}`` show the current run of each table, now and after later commits.

        All views share one lookup for all tables of the layer, which Spark runs once per
        query, so a join of several tables reads them as of one commit.
        """
        self.create_layers([layer])
        runs = f"""
            SELECT map_from_entries(collect_list(struct(name, run))) FROM (
                SELECT name, max_by(run_id, committed_at) AS run
                FROM json.`{self.root}/{layer}/_commits` LATERAL VIEW explode(split(tables, ',')) AS name
                GROUP BY name)"""
        for name in tables:
            query = f"""
                SELECT * EXCEPT (run_id) FROM parquet.`{self.root}/{layer}/{name}`
                WHERE run_id = element_at(({runs}), '{name}')"""
            self._define_view(layer, name, query)

    def _define_view(self, layer: str, name: str, query: str) -> None:
        known = self.spark.catalog.tableExists(f"{layer}.{name}")
        self.spark.sql(f"{'ALTER VIEW' if known else 'CREATE VIEW IF NOT EXISTS'} {layer}.{name} AS {query}")

    @staticmethod
    def part_name(table: str, value: int | None) -> str:
        """What the commit log calls one part of a table, to make a run current for that part alone."""
        return f"{table}:{'none' if value is None else value}"

    def _parts_query(self, layer: str, table: str, column: str) -> str:
        runs = f"""
            SELECT map_from_entries(collect_list(struct(name, run))) FROM (
                SELECT name, max(struct(committed_at, run_id)) AS run
                FROM json.`{self.root}/{layer}/_commits` LATERAL VIEW explode(split(tables, ',')) AS name
                GROUP BY name)"""
        part = f"concat('{table}:', coalesce(CAST({column} AS STRING), 'none'))"
        return f"""
            SELECT CAST({column} AS INT) AS {column}, * EXCEPT (run_id, {column}) FROM parquet.`{self.root}/{layer}/{table}`
            WHERE run_id = greatest(element_at(({runs}), '{table}'), element_at(({runs}), {part})).run_id"""

    def clean(self, keep: int = 1) -> list[str]:
        """Remove what this object wrote for failed runs, and for all but the newest ``keep`` of each table.

        Runs that are still being written, or not published yet, stay, and so does all that
        other jobs wrote. A query that began to read a removed run before can fail; give
        ``keep`` a higher value where that matters. Returns the removed folders.
        """
        if keep < 1:
            raise ValueError("the current run of each table must stay")
        removed = []
        for layer in {layer for layer, _, _ in self._written}:
            log = self._commit_log(layer).select("run_id", "committed_at", F.explode(F.split("tables", ",")).alias("name"))
            newest_first = F.reverse(F.array_sort(F.collect_list(F.struct("committed_at", "run_id"))))
            runs = {r.name: [c.run_id for c in r.commits] for r in log.groupBy("name").agg(newest_first.alias("commits")).collect()}
            for (own_layer, run_id, table), state in list(self._written.items()):
                if own_layer == layer and (state == "failed" or run_id in runs.get(table, [])[keep:]):
                    path = self.spark._jvm.org.apache.hadoop.fs.Path(self.run_path(layer, run_id, table))
                    path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                    removed.append(path.toString())
                    del self._written[layer, run_id, table]
        return removed

    def append(self, layer: str, table: str, rows: DataFrame) -> None:
        """Add rows to ``{layer}.{table}``, a table that only grows; its column ``part`` tells the appends apart, oldest first.

        Each append has a folder of its own, so jobs can add rows at the same time.
        """
        folder = f"{self.root}/{layer}/{table}"
        rows.write.parquet(f"{folder}/part={new_run_id()}")
        self.create_layers([layer])
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT * FROM parquet.`{folder}`")

    def appended(self, layer: str, table: str) -> DataFrame:
        """All rows that :meth:`append` added."""
        return self.spark.read.parquet(f"{self.root}/{layer}/{table}")

    def stored_rows(self, layer: str, table: str) -> int:
        """The rows that storage holds for a table, in whatever runs."""
        return read_folder(self.spark, f"{self.root}/{layer}/{table}").count()

    def record_audit(self, rows: list[AuditRow]) -> DataFrame:
        """Append audit rows to the table ``audit.loads`` and return them as a DataFrame.

        Each call writes a folder of its own, so jobs can record at the same time.
        """
        df = self.spark.createDataFrame(
            [(r.run_id, r.layer, r.table_name, r.rows_written, decimal.Decimal(f"{r.seconds:.3f}"), r.error_code, r.error_message)
             for r in rows],
            AUDIT_SCHEMA,
        )
        folder = f"{self.root}/audit/loads"
        df.coalesce(1).write.parquet(f"{folder}/part={new_run_id()}")
        self.create_layers(["audit"])
        self.spark.sql(f"CREATE OR REPLACE VIEW audit.loads AS SELECT * EXCEPT (part) FROM parquet.`{folder}`")
        return self.audit().where(F.col("run_id").isin(sorted({r.run_id for r in rows})))

    def audit(self) -> DataFrame:
        """The audit rows of all jobs."""
        return self.spark.read.parquet(f"{self.root}/audit/loads").drop("part")

    # -- reading ------------------------------------------------------------

    def _commit_log(self, layer: str) -> DataFrame:
        """The layer's commits. Reading never writes, so it can't disturb a commit in progress."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/{layer}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def current_run(self, layer: str) -> str | None:
        """The newest committed run of ``layer`` (one small read of the commit log)."""
        commits = self._commit_log(layer)
        newest = commits.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).select("run_id").head(1)
        return newest[0]["run_id"] if newest else None

    def current_runs(self, layer: str) -> dict[str, str]:
        """The current run of each table of ``layer``, as of one moment."""
        tables = self._commit_log(layer).select(F.explode(F.split("tables", ",")).alias("name"), "run_id", "committed_at")
        return dict(map(tuple, tables.groupBy("name").agg(F.max_by("run_id", "committed_at")).collect()))

    def read(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        return self.read_layer(layer, [table], run_id)[table]

    def read_layer(self, layer: str, tables, run_id: str | None = None) -> dict[str, DataFrame]:
        """``tables`` of one run, or of their current runs as of one moment."""
        runs = dict.fromkeys(tables, run_id) if run_id else self.current_runs(layer)
        missing = [t for t in tables if t not in runs]
        if missing:
            raise FileNotFoundError(f"{layer} has no published {', '.join(missing)} under {self.root}")
        return {t: read_folder(self.spark, self.run_path(layer, runs[t], t)) for t in tables}

    def read_parts(self, layer: str, table: str, column: str) -> DataFrame:
        """A table stored in parts by ``column``: each part from the last run that wrote it or the whole table.

        Run and part are folders, so a filter on ``column`` keeps other parts from being read.
        """
        return self.spark.sql(self._parts_query(layer, table, column))

    def row_counts(self, layer: str, tables, run_id: str) -> DataFrame:
        """``layer, table_name, row_count`` of each table of a run, counted from the stored files."""
        parts = [
            self.read(layer, t, run_id).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count"
            )
            for t in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
