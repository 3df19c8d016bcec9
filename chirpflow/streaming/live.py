"""Live dashboard results kept current as posts are stored.

Each result is a stateful streaming aggregation; its state lives in the
checkpoint, so a restart resumes the counts instead of rescanning the store.
No watermark is set: a late post still counts toward its own day.

Results are published per micro-batch through ``foreachBatch``:

* bounded results (a top 20, per-day or per-partition rows) are written as
  a whole new snapshot version after each trigger;
* keyed results that grow with users or ids receive only the rows that
  changed (``update`` mode) as a new batch of a version log; readers take,
  per key, the row from the newest batch (merge on read), and the log is
  compacted into a base every so many micro-batches.

Versions are numbered by micro-batch and count once committed, so a
micro-batch replayed after a failure writes identical rows again instead of
doubling them. Top-k results merge the changed counts with the previous
top k: counts only grow, so a user outside the previous top k whose count
did not change cannot enter it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.functions.labels import total_label
from chirpflow.operators.analytics import user_col, with_post_dates
from chirpflow.operators.ingest import parse_lossless
from chirpflow.operators.topk import top_k
from chirpflow.sources import store
from chirpflow.streaming.ingest import trigger_options

LIVE_TRIGGER = "5 seconds"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (spills to local disk, checkpointed remotely)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def start_publishing(agg: DataFrame, mode: str, on_batch: Callable[[DataFrame, int], None],
                     checkpoint: str, trigger: str) -> StreamingQuery:
    """Hand every micro-batch that has rows to ``on_batch``, which publishes them."""
    def guarded(batch: DataFrame, batch_id: int) -> None:
        # Micro-batches that changed nothing publish nothing. Kept while it is
        # looked at and written, so that the state behind it is updated once.
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return (agg.writeStream.outputMode(mode).foreachBatch(guarded)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def start_snapshots(agg: DataFrame, root: str, checkpoint: str,
                    shape: Callable[[DataFrame], DataFrame] = lambda d: d,
                    trigger: str = LIVE_TRIGGER, keep: int = 10) -> StreamingQuery:
    """Publish the whole (bounded) result of a complete-mode aggregation after each trigger.

    Of the snapshots this run wrote, the newest ``keep`` are kept.
    """
    retention = store.Retention(agg.sparkSession, keep)

    def publish(batch: DataFrame, batch_id: int) -> None:
        retention.add(store.replace_table(shape(batch).repartition(1), root, sequence=batch_id))

    return start_publishing(agg, "complete", publish, checkpoint, trigger)


def start_changes(agg: DataFrame, root: str, checkpoint: str, keys: Sequence[str],
                  shape: Callable[[DataFrame], DataFrame] = lambda d: d,
                  trigger: str = LIVE_TRIGGER, compact_every: int = 100,
                  layout: Callable[[DataFrame], DataFrame] = lambda d: d) -> StreamingQuery:
    """Publish the rows an update-mode aggregation changed, one log batch per micro-batch.

    Every ``compact_every`` micro-batches the log is merged into a new base,
    so a read never touches more than that many batch folders. ``layout`` puts
    the rows of batches and bases in the order they are stored in.
    """
    spark = agg.sparkSession
    batches = store.Retention(spark, keep=compact_every * 2)
    bases = store.Retention(spark, keep=2)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batches.add(store.log_append(layout(shape(batch)), root, batch_id))
        if (batch_id + 1) % compact_every == 0:
            bases.add(store.log_compact(layout(read_keyed(spark, root, keys)), root, batch_id))

    return start_publishing(agg, "update", publish, checkpoint, trigger)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return store.read_current(spark, root)


def _log_frame(spark: SparkSession, root: str) -> DataFrame:
    base, batches = store.log_parts(spark, root)
    parts = ([base] if base else []) + batches
    if not parts:
        raise FileNotFoundError(f"no committed rows under {root}")
    return spark.read.parquet(*parts).withColumn(
        "_v", F.regexp_extract(F.input_file_name(), r"/v-(\d{20})-", 1).cast("bigint"))


def read_keyed(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Current value per key of a change log: the row from the newest base or batch."""
    changes = _log_frame(spark, root)
    cols = [c for c in changes.columns if c not in keys and c != "_v"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), "_v").alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """All rows of an append log (a replayed batch is counted once)."""
    return _log_frame(spark, root).drop("_v")


def start_top_users(counts: DataFrame, root: str, checkpoint: str, k: int = 20,
                    with_share: bool = False, trigger: str = LIVE_TRIGGER,
                    keep: int = 10) -> StreamingQuery:
    """Keep the top-k users by count (``user, tweet_count`` in update mode) published.

    Each micro-batch merges the changed counts with the previous top k, so
    the published table never needs the full per-user state. Of the
    snapshots this run wrote, the newest ``keep`` are kept.
    """
    spark = counts.sparkSession
    retention = store.Retention(spark, keep)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("user", "tweet_count")
        previous = store.committed_versions(spark, root)
        if previous:
            old = spark.read.parquet(previous[-1]).select("user", "tweet_count")
            changed = old.unionByName(changed).groupBy("user").agg(
                F.max("tweet_count").alias("tweet_count"))
        best = top_k(changed, "tweet_count", "user", k).select(
            F.col("rank").cast("int"), "user", "tweet_count")
        if with_share:
            best = best.withColumn(
                "share", F.col("tweet_count") / F.sum("tweet_count").over(Window.partitionBy())
                .cast("double"))
        retention.add(store.replace_table(best.coalesce(1), root, sequence=batch_id))

    return start_publishing(counts, "update", publish, checkpoint, trigger)


def user_counts_stream(posts: DataFrame) -> DataFrame:
    return posts.groupBy(user_col(posts).alias("user")).agg(F.count(F.lit(1)).alias("tweet_count"))


def user_day_counts_stream(posts: DataFrame) -> DataFrame:
    dated = with_post_dates(posts)
    return dated.groupBy(user_col(dated).alias("user"), "day").agg(
        F.count(F.lit(1)).alias("tweet_count"))


def day_counts_stream(posts: DataFrame) -> DataFrame:
    return with_post_dates(posts).groupBy("day").agg(F.count(F.lit(1)).alias("tweet_count"))


HEALTH_TRIGGER = "2 seconds"


def start_ingest_health(messages: DataFrame, root: str, checkpoint: str, trigger: str = HEALTH_TRIGGER) -> StreamingQuery:
    """Keep messages read, accepted and rejected and the highest offset of every topic partition published."""
    health = parse_lossless(messages).groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count("reason").alias("rejected"),
        F.max("offset").alias("max_offset"))
    return start_snapshots(health, root, checkpoint, trigger=trigger)


def start_id_copies(messages: DataFrame, root: str, checkpoint: str, trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Keep the number of copies and the first broker time of every post id published."""
    parsed = parse_lossless(messages)
    per_id = parsed.where(F.col("reason").isNull() & F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"))
    return start_changes(per_id, root, checkpoint, ["id"], trigger=trigger)


def read_replayed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that arrived more than once, from what ``start_id_copies`` publishes."""
    return read_keyed(spark, root, ["id"]).where(F.col("copies") >= 2)


# A hashtag: a # not inside a word, then word characters of which the first is no combining mark.
HASHTAG = r"(?<![\p{L}\p{M}\p{Nd}_])#([\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*+)"


def tag_counts_stream(posts: DataFrame) -> DataFrame:
    """Posts per UTC day and lower-case hashtag; a tag repeated in one post counts once, undated posts not at all."""
    dated = with_post_dates(posts).where(F.col("day").isNotNull())
    tags = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(HASHTAG), 1))
    return dated.select("day", F.explode(tags).alias("tag")).groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"))


# HyperLogLog sketch size (log2 of buckets): relative standard error about 0.8%.
HLL_LG_K = 14


def distinct_users_stream(posts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day, a HyperLogLog sketch of the posting users.

    The state per day is one compact binary sketch that merges across
    micro-batches; small days stay exact in the sketch's list mode. The
    sketch ignores empty strings, so every name gets a one-character prefix
    and the empty user counts like any other.
    """
    dated = with_post_dates(posts).where(F.col("day").isNotNull())
    keyed = F.concat(F.lit("u"), user_col(dated))
    return dated.groupBy("day").agg(F.hll_sketch_agg(keyed, lg_k).alias("sketch"))


def distinct_users_shape(batch: DataFrame) -> DataFrame:
    return batch.select("day", F.hll_sketch_estimate("sketch").cast("double").alias("users_est"))


def totals_shape(batch: DataFrame) -> DataFrame:
    return batch.select("user", F.col("tweet_count").alias("total"),
                        total_label(F.col("tweet_count")).alias("label"))
