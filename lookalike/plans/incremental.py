"""Keep a window's edge table current one day at a time.

State lives in a folder (shared storage on a cluster), written in batches:

* ``records/<first>_<last>``: distinct (day, signer, receiver, receipt) records
  of the transaction files of the batch's days, partitioned by ``day``;
* ``receipts/<first>_<last>``: distinct (day, receipt) of the action files;
* ``edges/<end day>``: the edge table of the window ending on that day.

The first batch holds the whole starting window; each later batch holds the
new day (or, when catching up over several days, all of them at once).  Advancing the window from day ``d-1`` to ``d`` adds day ``d`` and
drops day ``d-D``.  An edge can change only if one of its records enters or
leaves, or if the receipt of one of its records gains or loses an action day in
the window, so only those affected pairs are recounted (distinct records across
the window's days, matched against the window's receipts) and upserted; pairs
left without a match disappear.  Every batch and edge table is a committed
version, so a step rerun after a stop recomputes the same table from the same
inputs, and a batch written twice changes nothing because records are counted
distinct.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, trailing_window
from ..functions.paths import ACTIONS, MAINNET, TRANSACTIONS
from ..operators.interactions import RECEIPT, RECEIVER, SIGNER
from ..session import work_folder
from ..sinks.versioned import VersionedFolder
from ..sources.logs import log_table, window_rows
from .ingest import window_edges

EDGE_SCHEMA = "actor string, item string, interactions bigint"
STATE_SCHEMAS = {
    "records": f"{SIGNER} string, {RECEIVER} string, {RECEIPT} string, day date",
    "receipts": "receipt_id string, day date",
}


class IncrementalEdges:
    """Edge table of a sliding window of ``days`` days, kept under ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, days: int, network: str = MAINNET):
        if int(days) < 1:
            raise ValueError(f"a window needs at least one day, got {days!r}")
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root.rstrip("/")
        self.days = int(days)
        self.network = network

    def _folder(self, kind: str, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{kind}/{name}")

    def _covered(self, day: dt.date) -> bool:
        """Whether a committed batch already holds the file day ``day``."""
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/receipts")
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return False
        for status in fs.listStatus(base):
            first, _, last = status.getPath().getName().partition("_")
            if first <= day.isoformat() <= last and self._folder("receipts", status.getPath().getName()).exists():
                return True
        return False

    def _write_days(self, first: dt.date, last: dt.date) -> None:
        """One batch holding the file days ``first``..``last``."""
        self._write_batch(f"{first.isoformat()}_{last.isoformat()}", last, (last - first).days + 1)

    def _write_batch(self, name: str, end: dt.date, days: int) -> None:
        """Deduplicated records and receipts of the ``days`` file days ending on ``end``."""
        records = self._folder("records", name)
        if not records.exists():
            tx = window_rows(log_table(self.spark, self.tables_dir, TRANSACTIONS), TRANSACTIONS, end, days, self.network)
            rows = tx.select(F.col("file_day").alias("day"), SIGNER, RECEIVER, RECEIPT).where(
                F.col(SIGNER).isNotNull() & F.col(RECEIVER).isNotNull() & F.col(RECEIPT).isNotNull()
            )
            rows.distinct().write.partitionBy("day").parquet(self._new_version(records))
        receipts = self._folder("receipts", name)
        if not receipts.exists():
            act = window_rows(log_table(self.spark, self.tables_dir, ACTIONS), ACTIONS, end, days, self.network)
            rows = act.select(F.col("file_day").alias("day"), "receipt_id").where(F.col("receipt_id").isNotNull())
            rows.distinct().write.partitionBy("day").parquet(self._new_version(receipts))

    def _new_version(self, folder: VersionedFolder) -> str:
        return f"{folder.path}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def _batches(self, kind: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{kind}")
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            current = self._folder(kind, status.getPath().getName()).current()
            if current:
                out.append(current)
        return out

    def _state(self, kind: str, first: dt.date, last: dt.date) -> DataFrame:
        """The batches' rows for the file days ``first``..``last`` (partition pruned)."""
        frames = [self.spark.read.schema(STATE_SCHEMAS[kind]).parquet(p) for p in self._batches(kind)]
        frame = frames[0]
        for other in frames[1:]:
            frame = frame.unionByName(other)
        return frame.where(F.col("day").between(F.lit(first), F.lit(last)))

    def start(self, end_day) -> DataFrame:
        """Compute the full window ending on ``end_day`` once; later days are merged."""
        end = as_date(end_day)
        start, _ = trailing_window(end, self.days)
        if not self._covered(end):
            self._write_days(start, end)
        folder = self._folder("edges", end.isoformat())
        if not folder.exists():
            folder.write(window_edges(self.spark, self.tables_dir, end, self.days, self.network))
        return folder.read(schema=EDGE_SCHEMA)

    def advance(self, new_day) -> DataFrame:
        """Merge file day ``new_day`` into the window ending the day before."""
        day = as_date(new_day)
        target = self._folder("edges", day.isoformat())
        if target.exists():
            return target.read(schema=EDGE_SCHEMA)
        previous = self._folder("edges", (day - dt.timedelta(days=1)).isoformat())
        if not previous.exists():
            raise FileNotFoundError(f"no edge table for the window ending {day - dt.timedelta(days=1)}")
        if not self._covered(day):
            self._write_days(day, day)
        leaving = day - dt.timedelta(days=self.days)
        start, _ = trailing_window(day, self.days)
        records = self._state("records", start, day)
        receipts = self._state("receipts", start, day).select("receipt_id").distinct()
        edge_days = F.col("day").isin(day, leaving)
        changed_records = self._state("records", leaving, day).where(edge_days)
        changed_receipts = self._state("receipts", leaving, day).where(edge_days).select("receipt_id")
        touched = records.join(changed_receipts, records[RECEIPT] == changed_receipts["receipt_id"], "left_semi")
        affected = (
            changed_records.unionByName(touched)
            .select(F.col(SIGNER).alias("actor"), F.col(RECEIVER).alias("item"))
            .distinct()
        )
        recount = (
            records.select(F.col(SIGNER).alias("actor"), F.col(RECEIVER).alias("item"), RECEIPT)
            .join(affected, ["actor", "item"], "left_semi")
            .distinct()
            .join(receipts, F.col(RECEIPT) == receipts["receipt_id"], "left_semi")
            .groupBy("actor", "item")
            .agg(F.count(F.lit(1)).alias("interactions"))
        )
        kept = previous.read(schema=EDGE_SCHEMA).join(affected, ["actor", "item"], "left_anti")
        target.write(kept.unionByName(recount))
        return target.read(schema=EDGE_SCHEMA)

    def run(self, first_end, last_end) -> DataFrame:
        """Start at ``first_end`` and advance one day at a time through ``last_end``."""
        current = as_date(first_end)
        out = self.start(current)
        last = as_date(last_end)
        if last > current and not self._covered(last):
            # Catching up: the new days' files go into one batch, then merge day by day.
            self._write_days(current + dt.timedelta(days=1), last)
        while current < last:
            current += dt.timedelta(days=1)
            out = self.advance(current)
        return out


def edges_incremental_merge(
    spark: SparkSession,
    tables_dir: str,
    first_end="2022-11-30",
    last_end="2022-12-12",
    days: int = 30,
    state_root: str | None = None,
) -> DataFrame:
    """The window edge table kept current by daily merges from ``first_end`` to ``last_end``."""
    state = IncrementalEdges(spark, tables_dir, state_root or work_folder(spark, "incremental-edges"), days)
    return state.run(first_end, last_end)
