"""Layer tables stored as immutable snapshots with a commit log.

Writing a table never touches its current contents: each write goes to a new
folder, and only when the write has fully succeeded is a commit record
appended to the warehouse's log. Readers resolve a table to its latest
committed snapshot, so a failed or interrupted load leaves the previous
snapshot readable. Commit records also carry the run that wrote them, which
lets a restarted run skip the tables it already completed.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..schemas import GOLD_DDL, SILVER_DDL

# Between the folders of a table that was appended to.
PATH_SEPARATOR = ";"
LAYOUTS = {"silver": SILVER_DDL, "gold": GOLD_DDL}
COMMIT_SCHEMA = ("layer string, table_name string, path string, run_id string, committed_at timestamp, "
                 "seconds double")


class Written(NamedTuple):
    """Files of a table that are written but not committed yet."""
    layer: str
    table: str
    path: str
    seconds: float


class LoadError(RuntimeError):
    """A table of a layer could not be written; its previous snapshot stays current."""

    def __init__(self, layer: str, table: str, cause: BaseException):
        super().__init__(f"loading {layer}.{table} failed: {cause}")
        self.layer = layer
        self.table = table


class SnapshotStore:
    """Tables of the warehouse under ``root``: ``root/<layer>/<table>/<snapshot>``
    plus the commit log ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._runs: dict[str, dict[tuple[str, str], str]] = {}
        # Tables may be written from several threads at once; appends to the
        # commit log share one output folder, so they are made one at a time.
        self._commit_lock = threading.Lock()
        self._waiting: list[list[tuple]] = []

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _latest(self, layer: str, table: str, run_id: str | None = None) -> str | None:
        log = self.commits().where((F.col("layer") == layer) & (F.col("table_name") == table))
        if run_id is not None:
            log = log.where(F.col("run_id") == run_id)
        row = log.orderBy(F.col("committed_at").desc(), F.col("path").desc()).select("path").first()
        return row[0] if row else None

    def current_path(self, layer: str, table: str) -> str | None:
        return self._latest(layer, table)

    def committed_path(self, layer: str, table: str, run_id: str) -> str | None:
        """Snapshot written for ``table`` by run ``run_id``, if that write completed.

        A run's commit records are read from the log once per store and kept up
        to date by :meth:`write`."""
        with self._commit_lock:
            if run_id not in self._runs:
                rows = self.commits().where(F.col("run_id") == run_id) \
                    .orderBy("committed_at", "path").select("layer", "table_name", "path").collect()
                self._runs[run_id] = {(r.layer, r.table_name): r.path for r in rows}
            return self._runs[run_id].get((layer, table))

    def open(self, layer: str, table: str, path: str) -> DataFrame:
        """A table from its committed path, which may name several folders, in its declared layout if it has one."""
        reader = self.spark.read
        if table in LAYOUTS.get(layer, {}):
            reader = reader.schema(LAYOUTS[layer][table])
        return reader.parquet(*path.split(PATH_SEPARATOR))

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise LookupError(f"{layer}.{table} has no committed snapshot under {self.root}")
        return self.open(layer, table, path)

    def write_files(self, df: DataFrame, layer: str, table: str, run_id: str, partition_by: tuple[str, ...] = ()) -> Written:
        """Writes ``df`` to a new folder that readers don't see until it is committed."""
        path = f"{self.root}/{layer}/{table}/{run_id}-{uuid.uuid4().hex[:12]}"
        started = time.perf_counter()
        try:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        except Exception as e:
            raise LoadError(layer, table, e) from e
        return Written(layer, table, path, time.perf_counter() - started)

    def commit(self, run_id: str, *written: Written) -> None:
        """Makes tables current, all at once: their records are in one file of the log.

        Commits that come while another is being written are then written together."""
        now = dt.datetime.now(dt.timezone.utc)
        mine = [(w.layer, w.table, w.path, run_id, now, w.seconds) for w in written]
        self._waiting.append(mine)
        with self._commit_lock:
            together = list(self._waiting)
            if mine in together:  # Else another thread has written it.
                try:
                    records = self.spark.createDataFrame([r for m in together for r in m], COMMIT_SCHEMA)
                    records.coalesce(1).write.mode("append").parquet(self.log_path)
                except Exception:
                    self._waiting.remove(mine)
                    raise
                del self._waiting[:len(together)]
            if run_id in self._runs:
                self._runs[run_id] |= {(w.layer, w.table): w.path for w in written}

    def write(self, df: DataFrame, layer: str, table: str, run_id: str, partition_by: tuple[str, ...] = ()) -> str:
        """Writes ``df`` as a new snapshot of ``layer.table`` and commits it."""
        written = self.write_files(df, layer, table, run_id, partition_by)
        self.commit(run_id, written)
        return written.path


def load_timings(store: SnapshotStore, run_id: str) -> DataFrame:
    """Seconds each table of a run took to write, per layer, with the layer totals.

    Tables of a layer written concurrently overlap, so a layer total is the
    sum of its tables' times, not its elapsed time."""
    tables = store.commits().where(F.col("run_id") == run_id).select("layer", "table_name", "seconds")
    totals = tables.groupBy("layer").agg(F.sum("seconds").alias("seconds")) \
        .select("layer", F.lit(None).cast("string").alias("table_name"), "seconds")
    return tables.unionByName(totals)
