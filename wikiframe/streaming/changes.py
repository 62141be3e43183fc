"""The change-event feed: de-duplication, lateness, windows and page state.

Events may be delivered more than once (same event_id, possibly much later)
and may arrive late. Every job here has a batch form (a DataFrame function)
and a streaming form that reads the feed with Structured Streaming, keeps
its state in the checkpoint folder and resumes after a stop without
emitting anything twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.storage import path_exists

CHANGE_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("wiki_db", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("ns", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("rev_id", T.LongType()),
        T.StructField("old_rev_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("log_action", T.StringType()),
        T.StructField("log_params", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in CHANGE_EVENT.fields]
EDIT_TYPES = ("edit", "new")

# ---------------------------------------------------------------- de-duplication


def earliest_arrivals(events: DataFrame) -> DataFrame:
    """Batch form: one row per event_id, from its earliest arrival (lowest received_ts)."""
    firsts = events.groupBy("event_id").agg(
        F.min_by(F.struct(*EVENT_COLUMNS), "received_ts").alias("e")
    )
    return firsts.select("e.*")


def read_change_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files arriving in `path`."""
    reader = spark.readStream.schema(CHANGE_EVENT)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


class FirstArrivals:
    """Keeps each event of the feed once, from its earliest arrival.

    Each micro-batch is reduced to one row per event_id (its lowest received_ts), and
    events kept by earlier batches are dropped, however long ago that was. What is left is
    written under kept/batch_id=N, overwritten when the batch is retried, and handed to
    `then(kept, batch_id)`. Only the event_id column of earlier batches is read.
    """

    def __init__(self, out_dir: str, then: Callable[[DataFrame, int], None] | None = None):
        self.out = f"{out_dir.rstrip('/')}/kept"
        self.then = then

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = earliest_arrivals(batch)
        if path_exists(spark, self.out):
            seen = spark.read.parquet(self.out).where(F.col("batch_id") < batch_id).select("event_id")
            firsts = firsts.join(seen, "event_id", "left_anti")
        path = f"{self.out}/batch_id={batch_id}"
        firsts.select(*EVENT_COLUMNS).write.mode("overwrite").parquet(path)
        if self.then:
            self.then(spark.read.schema(CHANGE_EVENT).parquet(path), batch_id)

    def events(self, spark: SparkSession) -> DataFrame:
        """Every event kept so far."""
        return spark.read.parquet(self.out).select(*EVENT_COLUMNS)


def _interval_ms(text: str) -> int:
    n, unit = text.split()
    unit = unit.rstrip("s")
    scale = {"second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}[unit]
    return int(n) * scale


# ---------------------------------------------------------------- lateness and windows

LATENESS = "1 hour"
WINDOW = "10 minutes"


def prior_max_event_ts(events: DataFrame, carry: Column | None = None, bucket_minutes: int = 60) -> DataFrame:
    """Add prior_max: the highest event_ts among events received before each event.

    Arrival order is (received_ts, event_id). A running maximum over one
    ordered sequence would put the whole feed in one task, so it is computed
    in two levels: per arrival bucket (received_ts cut into `bucket_minutes`
    slices) a running maximum inside the bucket, plus the maximum of all
    earlier buckets from a small per-bucket summary. `carry` is the maximum
    of everything before this input (a streaming job's state), or NULL.
    """
    micros = bucket_minutes * 60 * 1_000_000
    b = events.withColumn("_bucket", F.floor(F.unix_micros("received_ts") / micros))
    in_bucket = Window.partitionBy("_bucket").orderBy("received_ts", "event_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    b = b.withColumn("_local", F.max("event_ts").over(in_bucket))
    summary = b.groupBy("_bucket").agg(F.max("event_ts").alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.max("_bmax").over(earlier)).select("_bucket", "_before")
    carry_col = carry if carry is not None else F.lit(None).cast("timestamp")
    return (
        b.join(F.broadcast(summary), "_bucket")
        .withColumn("prior_max", F.greatest("_local", "_before", carry_col))
        .drop("_bucket", "_local", "_before")
    )


def flag_late(events: DataFrame, lateness: str = LATENESS, carry: Column | None = None) -> DataFrame:
    """Add prior_max and late (event_ts earlier than prior_max minus `lateness`)."""
    flagged = prior_max_event_ts(events, carry)
    limit = F.col("prior_max") - F.expr(f"INTERVAL {lateness}")
    return flagged.withColumn("late", F.coalesce(F.col("event_ts") < limit, F.lit(False)))


def edit_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("change_type").isin(*EDIT_TYPES))


def window_counts(counted: DataFrame, window: str = WINDOW) -> DataFrame:
    """Edits, bot edits and distinct editors per wiki and aligned event-time window."""
    return (
        counted.groupBy("wiki_db", F.window("event_ts", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("edits"),
            F.count(F.when(F.col("is_bot"), 1)).alias("bot_edits"),
            F.count_distinct("user_name").alias("editors"),
        )
        .select("wiki_db", F.col("w.start").alias("window_start"), "edits", "bot_edits", "editors")
    )


def window_end(ts: Column, width_micros: int) -> Column:
    """End of the epoch-aligned window of `width_micros` holding `ts`."""
    start = F.floor(F.unix_micros(ts) / F.lit(width_micros)) * F.lit(width_micros)
    return F.timestamp_micros((start + F.lit(width_micros)).cast("long"))


def late_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where("late").select(
        "event_id", "wiki_db", "event_ts", "received_ts",
        (F.col("prior_max") - F.col("event_ts")).alias("behind"),
    )


def edit_rate_windows(events: DataFrame) -> DataFrame:
    """Batch form: window counts of de-duplicated edit events that are not late."""
    flagged = flag_late(edit_events(earliest_arrivals(events)))
    return window_counts(flagged.where(~F.col("late")))


def late_change_events(events: DataFrame) -> DataFrame:
    """Batch form: de-duplicated edit events too late to be counted, and how far behind."""
    return late_rows(flag_late(edit_events(earliest_arrivals(events))))


class EditRateJob:
    """Streaming form of the windowed edit counts with a late-event side table.

    Each micro-batch is handled by `process`: it reads the previous batch's
    state (the highest event_ts so far and the counted events of windows
    that may still grow), flags late events, and writes, under folders
    named by batch id (overwritten when a batch is retried):

    * late/      late events with how far behind they were;
    * windows/   windows that can no longer change (their end is at or before
                 the highest event_ts minus the lateness), written once;
    * state/     the new running maximum and the still-open events.
    """

    def __init__(self, out_dir: str, lateness: str = LATENESS, window: str = WINDOW):
        self.out = out_dir.rstrip("/")
        self.lateness = lateness
        self.window = window

    def _state(self, spark: SparkSession, batch_id: int):
        path = f"{self.out}/state"
        if not path_exists(spark, path):
            return None, None
        prev = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
        last = prev.agg(F.max("batch_id")).first()[0]
        if last is None:
            return None, None
        st = prev.where(F.col("batch_id") == last)
        carry = st.agg(F.max("running_max")).first()[0]
        open_rows = st.where(F.col("event_id").isNotNull()).select(*EVENT_COLUMNS)
        return carry, open_rows

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carry, open_rows = self._state(spark, batch_id)
        edits = edit_events(batch.select(*EVENT_COLUMNS))
        carry_col = F.lit(carry).cast("timestamp") if carry is not None else None
        flagged = flag_late(edits, self.lateness, carry_col).cache()
        late_rows(flagged).write.mode("overwrite").parquet(f"{self.out}/late/batch_id={batch_id}")
        counted = flagged.where(~F.col("late")).select(*EVENT_COLUMNS)
        if open_rows is not None:
            counted = counted.unionByName(open_rows)
        new_max = flagged.agg(F.max("event_ts")).first()[0]
        running = max([x for x in (carry, new_max) if x is not None], default=None)
        if running is None:
            final, still_open = counted.limit(0), counted.limit(0)
        else:
            horizon = F.lit(running).cast("timestamp") - F.expr(f"INTERVAL {self.lateness}")
            end = window_end(F.col("event_ts"), _interval_ms(self.window) * 1000)
            final = counted.where(end <= horizon)
            still_open = counted.where(end > horizon)
        window_counts(final, self.window).write.mode("overwrite").parquet(
            f"{self.out}/windows/batch_id={batch_id}"
        )
        state = still_open.withColumn("running_max", F.lit(running).cast("timestamp"))
        marker = spark.createDataFrame([(running,)], "running_max timestamp")
        for c in EVENT_COLUMNS:
            marker = marker.withColumn(c, F.lit(None).cast(CHANGE_EVENT[c].dataType))
        state.unionByName(marker).write.mode("overwrite").parquet(f"{self.out}/state/batch_id={batch_id}")
        flagged.unpersist()

    def windows(self, spark: SparkSession, include_open: bool = True) -> DataFrame:
        """Final windows written so far; with include_open, also the open ones of the last state."""
        done = spark.read.parquet(f"{self.out}/windows").drop("batch_id")
        if not include_open:
            return done
        _, open_rows = self._state(spark, 1 << 62)
        if open_rows is None:
            return done
        return done.unionByName(window_counts(open_rows, self.window))

    def late(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/late").drop("batch_id")


# ---------------------------------------------------------------- page state


def _order(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def page_state_summary(events: DataFrame) -> DataFrame:
    """Per page, the effect of a set of change events, as a mergeable summary.

    title and deleted follow the last event (event_ts, then event_id) that
    sets them; rev_id is the largest revision of a 'new' or 'edit' event.
    Two summaries of the same page merge with `merge_page_states`.
    """
    e = events.where(F.col("page_id").isNotNull())
    is_edit = F.col("change_type").isin(*EDIT_TYPES)
    is_move = (F.col("change_type") == "log") & (F.col("log_type") == "move")
    is_delete = (F.col("change_type") == "log") & (F.col("log_type") == "delete")
    key = _order("event_ts", "event_id")
    sets_title = is_edit | is_move
    sets_deleted = is_edit | is_delete
    return e.groupBy("wiki_db", "page_id").agg(
        F.max_by(F.when(is_move, F.col("log_params")).otherwise(F.col("title")), F.when(sets_title, key)).alias("title"),
        F.max(F.when(sets_title, key)).alias("title_key"),
        F.max(F.when(is_edit, F.col("rev_id"))).alias("rev_id"),
        F.max_by(is_delete, F.when(sets_deleted, key)).alias("deleted"),
        F.max(F.when(sets_deleted, key)).alias("deleted_key"),
        F.max_by(F.col("ns"), key).alias("ns"),
        F.max(key).alias("last_key"),
    )


def merge_page_states(summaries: DataFrame) -> DataFrame:
    """Merge several summaries per page (associative: order of batches does not matter)."""
    return summaries.groupBy("wiki_db", "page_id").agg(
        F.max_by("title", "title_key").alias("title"),
        F.max("title_key").alias("title_key"),
        F.max("rev_id").alias("rev_id"),
        F.max_by("deleted", "deleted_key").alias("deleted"),
        F.max("deleted_key").alias("deleted_key"),
        F.max_by("ns", "last_key").alias("ns"),
        F.max("last_key").alias("last_key"),
    )


def page_states(summary: DataFrame) -> DataFrame:
    """The page table: title, latest revision, deleted flag and last event time."""
    return summary.select(
        "wiki_db",
        "page_id",
        "title",
        "rev_id",
        F.coalesce("deleted", F.lit(False)).alias("deleted"),
        F.col("last_key.event_ts").alias("last_event_ts"),
    )


class PageStateJob:
    """Streaming upsert of the page table from the change feed.

    Each micro-batch's per-page summary is written under summaries/batch_id=N (overwritten
    on retry). After every `compact_every` batches the table so far and the summaries since
    are merged into a new layer under layers/upto=N; the table is the newest layer merged
    with the few summaries after it. Merging is idempotent and its order does not matter.
    """

    def __init__(self, out_dir: str, compact_every: int = 16):
        self.out = out_dir.rstrip("/")
        self.compact_every = compact_every

    def process(self, batch: DataFrame, batch_id: int) -> None:
        page_state_summary(batch).write.mode("overwrite").parquet(f"{self.out}/summaries/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self._merged(batch.sparkSession, batch_id).write.mode("overwrite").parquet(f"{self.out}/layers/upto={batch_id}")

    def _merged(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest layer (older than batch `before`, if given) with all summaries after it."""
        summaries = spark.read.parquet(f"{self.out}/summaries")
        if path_exists(spark, f"{self.out}/layers"):
            layers = spark.read.parquet(f"{self.out}/layers")
            if before is not None:
                layers = layers.where(F.col("upto") < before)
            newest = layers.agg(F.max("upto")).first()[0]
            if newest is not None:
                layer = layers.where(F.col("upto") == newest).drop("upto")
                return merge_page_states(layer.unionByName(summaries.where(F.col("batch_id") > newest).drop("batch_id")))
        return merge_page_states(summaries.drop("batch_id"))

    def summary(self, spark: SparkSession) -> DataFrame:
        return self._merged(spark)

    def table(self, spark: SparkSession) -> DataFrame:
        return page_states(self.summary(spark))


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Run foreachBatch(handler) with a checkpoint; processes what is there and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    return q
