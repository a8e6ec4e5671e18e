"""Structured Streaming jobs over a message-log stream.

Each job takes a streaming DataFrame with the log columns of
:mod:`tallyflow.sources.topics` (Kafka in production, replayable files in
development), output folders and a checkpoint folder, and returns the
started :class:`StreamingQuery`.  The default trigger is ``availableNow``
(process what is there, then stop); pass ``trigger={"processingTime": "2
seconds"}`` for a long-running job.

Aggregating jobs run in update mode and store only the rows that changed
in each micro-batch; :func:`tallyflow.streaming.sinks.final_state` reads the
current value of every key.  Replayed deliveries are dropped by
:func:`tallyflow.sources.topics.once_per_message` before any counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.text import (
    access_fields,
    fields_ws,
    gateway_line,
    split_first,
    tokens,
    trim_ws,
    utc_time,
    whole_number,
)
from tallyflow.operators.joins import bounded_broadcast
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.sources.topics import of_topic, once_per_message
from tallyflow.streaming import ledger as ledger_table
from tallyflow.streaming.sinks import changelog, write_batch

DEFAULT_TRIGGER = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        w = w.queryName(name)
    return w.start()


def _update_changelog(df: DataFrame, out: str, checkpoint: str, trigger, name) -> StreamingQuery:
    return _start(df.writeStream.outputMode("update").foreachBatch(changelog(out)), checkpoint, trigger, name)


# --- stateless relays ------------------------------------------------------------

def gateway_clean_relay(
    log: DataFrame,
    out: str,
    ledger: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Clean gateway records into seven '|'-joined fields and publish them.

    Per micro-batch, in this order: the valid lines ``(partition, offset,
    line)`` are stored under ``out``; then, per topic partition, the next
    offset to read and the number of rejected records go to ``ledger``
    (read it with :func:`tallyflow.streaming.ledger.read_ledger`).
    """
    msgs = once_per_message(of_topic(log, "gateway")).select(
        "topic", "partition", "offset", gateway_line(F.col("value")).alias("line")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice: the lines, then the ledger
        try:
            write_batch(batch.where(F.col("line").isNotNull()).select("partition", "offset", "line"), out, batch_id)
            ledger_table.record(batch, ledger, batch_id, rejected=F.count_if(F.col("line").isNull()))
        finally:
            batch.unpersist()

    return _start(msgs.writeStream.foreachBatch(per_batch), checkpoint, trigger, name)


def resume_from_ledger(
    log: DataFrame, ledger: DataFrame, out: str, checkpoint: str, topic: str = "gateway",
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Read ``topic`` from the stored offsets on; unknown partitions from the start."""
    msgs = once_per_message(ledger_table.after_ledger(of_topic(log, topic), ledger))
    rows = msgs.select("partition", "offset", "value")
    return _start(rows.writeStream.format("parquet").option("path", out), checkpoint, trigger, name)


def rate_limited_intake(
    log: DataFrame, out: str, checkpoint: str, topic: str = "gateway",
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Copy one topic batch by batch under the batch id, dropping no row.

    The cap on records per batch belongs to the source (``maxOffsetsPerTrigger``
    for Kafka, ``maxFilesPerTrigger`` for files); the stored batch ids show
    how the rows were spread over batches.
    """
    msgs = once_per_message(of_topic(log, topic)).select("partition", "offset", "value")
    return _start(msgs.writeStream.foreachBatch(changelog(out)), checkpoint, trigger, name)


def access_blocklist(
    log: DataFrame, blocked: DataFrame, out: str, checkpoint: str,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Drop access lines from listed addresses; emit ``(ip, rest)`` of the others.

    ``blocked`` is a static table with an ``ip`` column (trimmed here, an
    address listed twice is one entry), joined to the stream by broadcast
    when its row count is within the broadcast limit.
    """
    parts = split_first(trim_ws(F.col("value")), "##")
    lines = once_per_message(of_topic(log, "access")).select(
        "partition", "offset", trim_ws(parts["head"]).alias("ip"), parts["rest"].alias("rest")
    ).where(F.col("ip").isNotNull())
    listed = blocked.select(trim_ws(F.col("ip")).alias("ip")).where(F.col("ip").isNotNull()).distinct()
    kept = lines.join(bounded_broadcast(listed, blocked), "ip", "left_anti").select("partition", "offset", "ip", "rest")
    return _start(kept.writeStream.format("parquet").option("path", out), checkpoint, trigger, name)


# --- windows and running state ------------------------------------------------------

def _words(log: DataFrame) -> DataFrame:
    msgs = once_per_message(of_topic(log, "words"))
    return msgs.select("arrival", F.explode(tokens(F.col("value"))).alias("word"))


def word_sliding_windows(
    log: DataFrame, out: str, checkpoint: str, interval_s: int = 2, length: int = 3, slide: int = 2,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Word counts over windows of ``length`` intervals moving by ``slide``, by arrival."""
    w = F.window("arrival", f"{interval_s * length} seconds", f"{interval_s * slide} seconds")
    counts = _words(log).groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )
    return _update_changelog(counts, out, checkpoint, trigger, name)


def word_running_count(
    log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Total occurrences of every word since the stream started (no expiry)."""
    counts = _words(log).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _update_changelog(counts, out, checkpoint, trigger, name)


def word_batch_counts(
    log: DataFrame, out: str, checkpoint: str, interval_s: int = 2,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Word counts of each arrival interval alone (tumbling windows)."""
    w = F.window("arrival", f"{interval_s} seconds")
    counts = _words(log).groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("batch_start"), "word", "n"
    )
    return _update_changelog(counts, out, checkpoint, trigger, name)


def batch_sizes(
    log: DataFrame, out: str, checkpoint: str, interval_s: int = 2,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Distinct messages of the whole log per arrival interval."""
    w = F.window("arrival", f"{interval_s} seconds")
    counts = once_per_message(log).groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("batch_start"), "n"
    )
    return _update_changelog(counts, out, checkpoint, trigger, name)


def access_window_hits(
    log: DataFrame, out: str, checkpoint: str, length: str = "10 minutes", slide: str = "5 minutes",
    lateness: str | None = None, trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Hits per client address over sliding windows of the time in each line.

    Without ``lateness`` every row counts however late it arrives and window
    state is kept; with it, windows older than the lateness limit are closed
    and their state dropped.
    """
    f = access_fields(F.col("value"))
    text = F.get(f, 1)
    valid = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    lines = once_per_message(of_topic(log, "access")).select(
        F.when((F.size(f) == 5) & valid, utc_time(text, "yyyy-MM-dd HH:mm:ss")).alias("event_time"),
        trim_ws(F.get(f, 0)).alias("ip"),
    ).where(F.col("event_time").isNotNull())
    if lateness:
        lines = lines.withWatermark("event_time", lateness)
    w = F.window("event_time", length, slide)
    hits = lines.groupBy(w.alias("w"), "ip").agg(F.count(F.lit(1)).alias("hits")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ip", "hits"
    )
    return _update_changelog(hits, out, checkpoint, trigger, name)


def shop_leaderboard(
    log: DataFrame, board: str, checkpoint: str, top: int = 3,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Running sales per (category, brand) and, after every batch, the top brands.

    The running totals are streaming state (complete mode hands every batch
    the current total of every key); each batch ranks them per category and
    stores that leaderboard under its batch id.
    """
    f = fields_ws(F.col("value"))
    sales = once_per_message(of_topic(log, "shop")).where(F.size(f) >= 3).select(
        F.get(f, 2).alias("category"), F.get(f, 1).alias("brand")
    )
    running = sales.groupBy("category", "brand").agg(F.count(F.lit(1)).alias("sales"))

    def per_batch(current: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_group(current, ["category"], [F.col("sales").desc(), F.col("brand").asc()], top)
        write_batch(ranked.select("category", F.col("rank").cast("int"), "brand", "sales"), board, batch_id)

    writer = running.writeStream.outputMode("complete").foreachBatch(per_batch)
    return _start(writer, checkpoint, trigger, name)


def status_running_bytes(
    log: DataFrame, out: str, checkpoint: str, idle_ms: int | None = None,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Per response status, running bytes and lines kept by a user state update.

    The update function (:func:`tallyflow.streaming.state.add_bytes`) gets the
    old state and each task's sums of one status and returns the new totals.
    With ``idle_ms`` it forgets a status that had no lines for so many milliseconds.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from tallyflow.streaming.state import STATE_SCHEMA, TOTALS_SCHEMA, add_bytes, sum_per_status
    from tallyflow.workspace import ship_package

    ship_package(log.sparkSession)

    f = access_fields(F.col("value"))
    lines = once_per_message(of_topic(log, "access")).where(F.size(f) == 5).select(
        F.get(f, 3).alias("status"), F.coalesce(whole_number(F.get(f, 4)), F.lit(0)).alias("bytes")
    )
    sums = lines.mapInPandas(sum_per_status, "status string, bytes bigint, lines bigint")

    def update(key, chunks, state):
        return add_bytes(key, chunks, state, idle_ms)

    timeout = GroupStateTimeout.NoTimeout if idle_ms is None else GroupStateTimeout.ProcessingTimeTimeout
    totals = sums.groupBy("status").applyInPandasWithState(update, TOTALS_SCHEMA, STATE_SCHEMA, "update", timeout)
    return _update_changelog(totals, out, checkpoint, trigger, name)
