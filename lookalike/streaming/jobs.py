"""Structured Streaming jobs over the daily logs as they arrive.

Log rows arrive as files in a landing folder (one folder per log).  Each job
reads them with ``readStream`` and either uses Spark's own stateful operators
(the event-time bounded stream-stream join) or a ``foreachBatch`` sink that
keeps exactly-once, append-only state (:class:`~lookalike.streaming.state.BatchTables`).
All jobs run with ``trigger(availableNow=True)``: one call processes every
file present and stops, and the next call resumes from the checkpoint, so a
restart neither loses nor double counts rows.  The same code runs
continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.paths import ACTIONS, DAILY, MAINNET, TRANSACTIONS, entity_prefix, file_day
from ..operators.interactions import RECEIPT, RECEIVER, SIGNER
from ..session import materialize
from ..sinks.versioned import VersionedFolder
from ..sources.csv_logs import read_csv_files
from ..sources.logs import window_rows
from .state import BatchTables

# Column layout of the two logs (and of the files that deliver them).
TRANSACTION_SCHEMA = (
    "transaction_hash string, block_height bigint, block_timestamp timestamp_ntz, signer_account_id string, "
    "nonce bigint, receiver_account_id string, converted_into_receipt_id string, status string, "
    "receipt_conversion_gas_burnt bigint, receipt_conversion_tokens_burnt string, blob_name string"
)
ACTION_SCHEMA = (
    "receipt_id string, index_in_action_receipt int, action_kind string, args string, "
    "receipt_predecessor_account_id string, receipt_receiver_account_id string, block_height bigint, "
    "block_timestamp timestamp_ntz, blob_name string"
)
SCHEMAS = {TRANSACTIONS: TRANSACTION_SCHEMA, ACTIONS: ACTION_SCHEMA}

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RECORDS = f"{SIGNER} string, {RECEIVER} string, {RECEIPT} string"
RECEIPTS = "receipt_id string"
EDGE_DELTA = "actor string, item string, interactions bigint"


def log_stream(spark: SparkSession, folder: str, entity: str, files_per_trigger: int = 100) -> DataFrame:
    """Rows of one log as a stream of the Parquet files landing in ``folder``."""
    return spark.readStream.schema(SCHEMAS[entity]).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def run_to_end(stream: DataFrame, process, checkpoint: str) -> StreamingQuery:
    """Process everything available now through ``process(batch, batch_id)``, then stop.

    Keyed state lies in RocksDB on the executors' disks, not in their heap.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
    return query


def _mainnet_daily(rows: DataFrame, entity: str) -> DataFrame:
    prefix = entity_prefix(MAINNET, entity, DAILY)
    return rows.where(F.col("blob_name").startswith(prefix)).withColumn("file_day", file_day("blob_name", prefix))


def _events(tx: DataFrame, actions: DataFrame) -> DataFrame:
    """Both logs as one stream of (kind, signer, receiver, receipt, file_day)."""
    t = tx.select(
        F.lit("tx").alias("kind"), F.col(SIGNER), F.col(RECEIVER), F.col(RECEIPT).alias("receipt"), "file_day"
    )
    a = actions.select(
        F.lit("act").alias("kind"),
        F.lit(None).cast("string").alias(SIGNER),
        F.lit(None).cast("string").alias(RECEIVER),
        F.col("receipt_id").alias("receipt"),
        "file_day",
    )
    return t.unionByName(a)


class StreamingEdgeCounts:
    """Edge counts kept current as transaction and action files arrive, in any order.

    Spark's keyed state does the work: each log is deduplicated
    (``dropDuplicates``), and a stream-stream join on the receipt emits every
    distinct record exactly once, in the batch where its receipt is first seen
    on both sides, whichever came first.  The sink only appends per-batch
    count deltas; edges are their sums.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.state = BatchTables(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.has(batch_id):
            return
        delta = batch.groupBy(F.col(SIGNER).alias("actor"), F.col(RECEIVER).alias("item")).agg(
            F.count(F.lit(1)).alias("interactions")
        )
        self.state.commit(batch_id, {"edge_delta": delta})

    def run(self, tx_folder: str, action_folder: str, end_date, days: int) -> None:
        tx = window_rows(log_stream(self.spark, tx_folder, TRANSACTIONS), TRANSACTIONS, end_date, days)
        act = window_rows(log_stream(self.spark, action_folder, ACTIONS), ACTIONS, end_date, days)
        records = (
            tx.where(F.col(SIGNER).isNotNull() & F.col(RECEIVER).isNotNull() & F.col(RECEIPT).isNotNull())
            .select(SIGNER, RECEIVER, RECEIPT)
            .dropDuplicates()
        )
        receipts = act.where(F.col("receipt_id").isNotNull()).select("receipt_id").dropDuplicates()
        matched = records.join(receipts, records[RECEIPT] == receipts["receipt_id"], "inner")
        run_to_end(matched.select(SIGNER, RECEIVER), self.process, self.checkpoint)

    def edges(self) -> DataFrame:
        deltas = self.state.read("edge_delta", EDGE_DELTA)
        return deltas.groupBy("actor", "item").agg(F.sum("interactions").cast("bigint").alias("interactions"))

    def compact(self) -> None:
        """Fold the per-batch deltas into one table of current edge counts."""
        self.state.compact("edge_delta", EDGE_DELTA, lambda rows: rows.groupBy("actor", "item").agg(
            F.sum("interactions").cast("bigint").alias("interactions")
        ))


class StreamingReceiverPopularity:
    """Running distinct signers and distinct transactions per receiver.

    One ``dropDuplicates`` over (receiver, kind, value) keeps each signer and
    each transaction of a receiver once across all batches; the sink appends
    per-batch counts of the new ones.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.state = BatchTables(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.has(batch_id):
            return
        delta = batch.groupBy(RECEIVER).agg(
            F.count_if(F.col("kind") == "signer").alias("users"),
            F.count_if(F.col("kind") == "transaction").alias("transactions"),
        )
        self.state.commit(batch_id, {"delta": delta})

    def run(self, tx_folder: str) -> None:
        tx = _mainnet_daily(log_stream(self.spark, tx_folder, TRANSACTIONS), TRANSACTIONS)
        tagged = tx.where(F.col(RECEIVER).isNotNull()).select(
            RECEIVER,
            F.explode(
                F.array(
                    F.struct(F.lit("signer").alias("kind"), F.col(SIGNER).alias("value")),
                    F.struct(F.lit("transaction").alias("kind"), F.col("transaction_hash").alias("value")),
                )
            ).alias("t"),
        ).select(RECEIVER, "t.kind", "t.value")
        fresh = tagged.where(F.col("value").isNotNull()).dropDuplicates([RECEIVER, "kind", "value"])
        run_to_end(fresh, self.process, self.checkpoint)

    def popularity(self) -> DataFrame:
        deltas = self.state.read("delta", f"{RECEIVER} string, users bigint, transactions bigint")
        return deltas.groupBy(F.col(RECEIVER).alias("receiver")).agg(
            F.sum("users").cast("bigint").alias("users"), F.sum("transactions").cast("bigint").alias("transactions")
        )


class StreamingBotAlerts:
    """Signers with at least ``threshold`` distinct transactions in one clock hour of block time.

    Batches append what they signed; copies are dropped when the alerts are read.
    No row is ever too late to count, and the stream itself keeps no state.
    """

    SIGNED = "signer string, window_start timestamp_ntz, transaction_hash string"

    def __init__(self, spark: SparkSession, state_root: str, threshold: int = 3):
        self.spark = spark
        self.threshold = threshold
        self.state = BatchTables(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.state.has(batch_id):
            self.state.commit(batch_id, {"signed": batch.distinct()})

    def run(self, tx_folder: str) -> None:
        tx = _mainnet_daily(log_stream(self.spark, tx_folder, TRANSACTIONS), TRANSACTIONS)
        hour = F.date_trunc("hour", F.col("block_timestamp").cast("timestamp")).cast("timestamp_ntz")
        signed = tx.where(F.col(SIGNER).isNotNull()).select(
            F.col(SIGNER).alias("signer"), hour.alias("window_start"), "transaction_hash"
        )
        run_to_end(signed, self.process, self.checkpoint)

    def alerts(self) -> DataFrame:
        counts = self.state.read("signed", self.SIGNED).groupBy("signer", "window_start").agg(
            F.count_distinct("transaction_hash").alias("transactions")
        )
        return counts.where(F.col("transactions") >= self.threshold)


class BoundedReceiptMatch:
    """Transactions matched to actions executed within ``horizon`` of them, by a stream-stream join.

    Both sides carry an event-time watermark (``lateness``), so Spark drops join
    state once no later row can match it; a record matched by several actions
    is kept once by keyed state under the same watermark, and the sink appends
    per-batch counts.  Rows that arrive behind the watermark can't be matched any
    more; ``late_rows`` tells how many there were.
    """

    LATE = "batch bigint, rows bigint"

    def __init__(self, spark: SparkSession, state_root: str, horizon: str = "24 hours", lateness: str = "3 days"):
        self.late = BatchTables(spark, f"{state_root}/late")
        self.spark = spark
        self.horizon = horizon
        self.lateness = lateness
        self.state = BatchTables(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.has(batch_id):
            return
        self.state.commit(batch_id, {"records": batch.select(SIGNER, RECEIVER, RECEIPT)})

    def run(self, tx_folder: str, action_folder: str) -> None:
        tx = (
            _mainnet_daily(log_stream(self.spark, tx_folder, TRANSACTIONS), TRANSACTIONS)
            .where(F.col(RECEIPT).isNotNull())
            .select(SIGNER, RECEIVER, RECEIPT, F.col("block_timestamp").cast("timestamp").alias("tx_time"))
            .withWatermark("tx_time", self.lateness)
        )
        act = (
            _mainnet_daily(log_stream(self.spark, action_folder, ACTIONS), ACTIONS)
            .where(F.col("receipt_id").isNotNull())
            .select("receipt_id", F.col("block_timestamp").cast("timestamp").alias("act_time"))
            .withWatermark("act_time", self.lateness)
        )
        cond = (
            (tx[RECEIPT] == act["receipt_id"])
            & (act["act_time"] >= tx["tx_time"])
            & (act["act_time"] <= tx["tx_time"] + F.expr(f"INTERVAL {self.horizon}"))
        )
        matched = (
            tx.join(act, cond, "inner")
            .where(F.col(SIGNER).isNotNull() & F.col(RECEIVER).isNotNull())
            .select(SIGNER, RECEIVER, RECEIPT, "tx_time")
            .dropDuplicates([SIGNER, RECEIVER, RECEIPT, "tx_time"])
        )
        query = run_to_end(matched, self.process, self.checkpoint)
        dropped = [(p.batchId, sum(o.numRowsDroppedByWatermark for o in p.stateOperators)) for p in query.recentProgress]
        late = [row for row in dropped if row[1]]
        if late and not self.late.has(late[-1][0]):
            self.late.commit(late[-1][0], {"late": self.spark.createDataFrame(late, self.LATE).coalesce(1)})

    def late_rows(self) -> DataFrame:
        """One row: ``late_rows``, how many rows came too late to be matched."""
        late = self.late.read("late", self.LATE)
        return late.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("late_rows"))

    def edges(self) -> DataFrame:
        records = self.state.read("records", RECORDS).distinct()
        return records.groupBy(F.col(SIGNER).alias("actor"), F.col(RECEIVER).alias("item")).agg(
            F.count(F.lit(1)).alias("interactions")
        )


class DailyEdgesWithCutoff:
    """Edges per block day; a row whose file day is more than ``max_delay_days`` after
    its block day is late: it is dropped and counted, never reopening a closed day.

    The file day alone decides what is late, whatever the order in which files
    arrive.  Batches append their records; copies are dropped when the edges are
    read, so the stream itself keeps no state.  A day is final once a file ``max_delay_days + 1`` days later
    has been seen.  Records match a receipt present anywhere in ``receipts``
    (a static table).
    """

    def __init__(self, spark: SparkSession, state_root: str, receipts: DataFrame, max_delay_days: int = 1):
        self.spark = spark
        self.receipts = receipts.select("receipt_id").where(F.col("receipt_id").isNotNull()).distinct()
        self.max_delay = max_delay_days
        self.state = BatchTables(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.has(batch_id):
            return
        batch = batch.persist()
        progress = batch.agg(F.count_if("late").alias("late_rows"), F.max("file_day").alias("max_file_day"))
        fresh = batch.where(~F.col("late") & F.col("day").isNotNull()).select("day", SIGNER, RECEIVER, RECEIPT).distinct()
        self.state.commit(batch_id, {"records": fresh, "progress": progress})
        batch.unpersist()

    def run(self, tx_folder: str) -> None:
        tx = _mainnet_daily(log_stream(self.spark, tx_folder, TRANSACTIONS), TRANSACTIONS)
        rows = (
            tx.where(F.col("file_day").isNotNull())
            .withColumn("day", F.to_date("block_timestamp"))
            .withColumn("late", F.datediff("file_day", "day") > self.max_delay)
        )
        usable = F.col(SIGNER).isNotNull() & F.col(RECEIVER).isNotNull() & F.col(RECEIPT).isNotNull()
        # Late or unusable rows are only counted.
        day = F.when(~F.col("late") & usable, F.col("day")).alias("day")
        keyed = rows.select("file_day", day, SIGNER, RECEIVER, RECEIPT, "late")
        run_to_end(keyed, self.process, self.checkpoint)

    def late_rows(self) -> DataFrame:
        return self.state.read("progress", "late_rows bigint, max_file_day date").agg(
            F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows")
        )

    def final_days(self) -> DataFrame:
        """Days closed by the cutoff: no row for them can still arrive."""
        last = self.state.read("progress", "late_rows bigint, max_file_day date").agg(F.max("max_file_day")).scalar()
        records = self.state.read("records", f"day date, {RECORDS}")
        return records.select("day").distinct().where(F.date_add(F.col("day"), self.max_delay + 1) <= last)

    def edges(self) -> DataFrame:
        records = self.state.read("records", f"day date, {RECORDS}").distinct()
        matched = records.join(self.receipts, records[RECEIPT] == self.receipts["receipt_id"], "left_semi")
        return matched.groupBy("day", F.col(SIGNER).alias("actor"), F.col(RECEIVER).alias("item")).agg(
            F.count(F.lit(1)).alias("interactions")
        )


class CleanTransactions:
    """The transactions of the daily exports without repeats, kept up for as long as files arrive.

    A transaction may be exported again up to ``max_delay_days`` after the day it happened;
    rows of later files are left out and counted.  Files come in the order of
    their days.  A copy of a row can therefore follow by that many days at most, and Spark's
    keyed state forgets each row once the files are past them: what is
    remembered covers a few days, however long the job has been running.
    """

    COLUMNS = [c.split()[0] for c in TRANSACTION_SCHEMA.split(", ") if not c.startswith("blob_name")]
    ROWS = ", ".join(c for c in TRANSACTION_SCHEMA.split(", ") if not c.startswith("blob_name"))

    def __init__(self, spark: SparkSession, state_root: str, max_delay_days: int = 1):
        self.spark = spark
        self.max_delay = max_delay_days
        self.state = BatchTables(spark, f"{state_root}/state")
        self.late = BatchTables(spark, f"{state_root}/late")
        self.checkpoint = f"{state_root}/checkpoint"

    def run(self, tx_folder: str) -> StreamingQuery:
        rows = _mainnet_daily(log_stream(self.spark, tx_folder, TRANSACTIONS), TRANSACTIONS).where(F.col("file_day").isNotNull())
        late = F.datediff("file_day", F.to_date("block_timestamp")) > self.max_delay

        def keep(batch: DataFrame, batch_id: int) -> None:
            if not self.state.has(batch_id):
                self.state.commit(batch_id, {"rows": batch.select(self.COLUMNS)})

        def count(batch: DataFrame, batch_id: int) -> None:
            if not self.late.has(batch_id):
                self.late.commit(batch_id, {"late": batch.agg(F.count(F.lit(1)).alias("rows"))})

        run_to_end(rows.where(late).select("file_day"), count, f"{self.checkpoint}/late")
        on_time = rows.where(~late).withColumn("seen", F.col("file_day").cast("timestamp"))
        once = on_time.withWatermark("seen", f"{self.max_delay} days").dropDuplicatesWithinWatermark(self.COLUMNS)
        return run_to_end(once, keep, f"{self.checkpoint}/rows")

    def transactions(self) -> DataFrame:
        return self.state.read("rows", self.ROWS)

    def late_rows(self) -> DataFrame:
        """One row: ``late_rows``, how many rows were left out."""
        return self.late.read("late", "rows bigint").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("late_rows"))


class WindowedRecords:
    """Deduplicated records and receipts by file day, for windows that slide with the data.

    Each batch appends its distinct records and receipts, sorted by file day, so
    a read of a window skips the files and row groups of days that have left it.
    Copies across batches go when a window is read; the stream keeps no state.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.state = BatchTables(spark, f"{state_root}/state")
        self.checkpoint = f"{state_root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.has(batch_id):
            return
        batch = batch.persist()
        records = batch.where(F.col("kind") == "tx").select("file_day", SIGNER, RECEIVER, F.col("receipt").alias(RECEIPT))
        receipts = batch.where(F.col("kind") == "act").select("file_day", F.col("receipt").alias("receipt_id"))
        parts = {"records": records, "receipts": receipts}
        self.state.commit(batch_id, {k: v.distinct().sortWithinPartitions("file_day") for k, v in parts.items()})
        batch.unpersist()

    def run(self, tx_folder: str, action_folder: str) -> None:
        tx = _mainnet_daily(log_stream(self.spark, tx_folder, TRANSACTIONS), TRANSACTIONS)
        act = _mainnet_daily(log_stream(self.spark, action_folder, ACTIONS), ACTIONS)
        events = _events(tx, act).where(F.col("file_day").isNotNull() & F.col("receipt").isNotNull())
        usable = (F.col("kind") == "act") | (F.col(SIGNER).isNotNull() & F.col(RECEIVER).isNotNull())
        run_to_end(events.where(usable), self.process, self.checkpoint)

    def last_day(self):
        return self.state.read("records", f"file_day date, {RECORDS}").agg(F.max("file_day")).first()[0]

    def window_edges(self, days: int, end_day: dt.date | None = None) -> DataFrame:
        """Edges of the ``days`` file days ending on ``end_day`` (default: the latest day seen).

        Days before the window are expired: they are pruned from the read and
        never reach the result.
        """
        end = end_day or self.last_day()
        if end is None:
            return self.spark.createDataFrame([], EDGE_DELTA)
        start = end - dt.timedelta(days=days - 1)
        in_window = F.col("file_day").between(F.lit(start), F.lit(end))
        records = self.state.read("records", f"file_day date, {RECORDS}").where(in_window).drop("file_day").distinct()
        receipts = self.state.read("receipts", "file_day date, receipt_id string").where(in_window).select("receipt_id").distinct()
        matched = records.join(receipts, records[RECEIPT] == receipts["receipt_id"], "left_semi")
        return matched.groupBy(F.col(SIGNER).alias("actor"), F.col(RECEIVER).alias("item")).agg(
            F.count(F.lit(1)).alias("interactions")
        )


def refresh_scores(spark: SparkSession, edges: DataFrame, target: str, denylist, score) -> DataFrame:
    """Recompute scores from the current edges and replace the published result at once.

    Thresholds are global, so any new edge can move any score: the refresh
    rescores from the maintained edges and swaps the whole result, which drops
    pairs that lost their last shared item and never duplicates a pair.  The edges are
    counted once, as thresholds, popularity and scores all read them.
    """
    folder = VersionedFolder(spark, target)
    folder.write(score(materialize(edges), denylist=denylist))
    return folder.read()


def _raw_state(spark: SparkSession, raw_root: str, entity: str) -> BatchTables:
    return BatchTables(spark, f"{raw_root}/{entity}")


def ingest_files(spark: SparkSession, landing: str, raw_root: str, entity: str, network: str = MAINNET) -> None:
    """Copy newly landed CSV files of one log into its raw table, each file exactly once.

    Only ``<network>/daily_data/<entity>/`` under the landing folder is watched,
    so other networks and granularities are never read.  The stream carries
    file names; each batch reads its files with columns picked by header name.
    A restart neither rereads nor loses a file.
    """
    base = landing.rstrip("/") + "/"
    watched = entity_prefix(network, entity, DAILY)
    fields = [c.split()[0] for c in SCHEMAS[entity].split(", ") if not c.startswith("blob_name")]
    state = _raw_state(spark, raw_root, entity)

    def process(batch: DataFrame, batch_id: int) -> None:
        if not state.has(batch_id):
            names = [row["name"] for row in batch.collect()]  # as many as one trigger takes
            state.commit(batch_id, {"rows": read_csv_files(spark, base, names, fields)})

    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 50)
        .load(base + watched)
    )
    name = F.expr(f"substring(path, instr(path, '{watched}'))")
    run_to_end(files.select(name.alias("name")), process, f"{raw_root}/_checkpoints/{entity}")


def ingested_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows taken from each file, per log: ``entity, blob_name, rows``."""
    parts = []
    for entity in (TRANSACTIONS, ACTIONS):
        raw = _raw_state(spark, raw_root, entity).read("rows", "blob_name string")
        parts.append(raw.groupBy("blob_name").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(entity).alias("entity"), "blob_name", "rows"))
    return parts[0].unionByName(parts[1])
