"""The dashboard's periodic refresh as one streaming job.

Every trigger (5 seconds, like the page's polling) is one refresh: the top
users with their shares, and for every page opened since the last refresh
(timeline requests in the request log), that name's timeline and total.

A refresh reads no posts. Two small tables follow the store as it grows: the
top users, and the posts per account and day, stored in the order of a hash
bucket of the name so that Parquet's statistics leave most other accounts
unread. Before each refresh they take in the posts stored since the last one.
Each refresh is published as its own version, numbered by micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.functions.labels import total_label
from chirpflow.operators import analytics as A
from chirpflow.operators import dashboard as D
from chirpflow.operators.analytics import user_col
from chirpflow.operators.serving import bucket_count, user_bucket, write_keyed_by_user
from chirpflow.sources import store
from chirpflow.streaming import live as L
from chirpflow.streaming.ingest import await_idle, trigger_options

REFRESH_TRIGGER = "5 seconds"
REFRESH_COLUMNS = {"kind": "string", "rank": "int", "user": "string", "day": "string", "tweet_count": "bigint", "share": "double", "label": "string"}
TIMELINE_KEYS = ["bucket", "user", "day"]
TIMELINE_BUCKETS = 4096


def start_tables(posts: DataFrame, base: str, k: int = 20, trigger: str = L.LIVE_TRIGGER) -> list[StreamingQuery]:
    """Keep the tables that refreshes read current under ``base``, from a stream of stored posts."""
    in_buckets = lambda rows: rows.withColumn("bucket", user_bucket(user_col(rows), TIMELINE_BUCKETS))
    return [L.start_changes(L.user_day_counts_stream(posts), f"{base}/timelines", f"{base}/checkpoint-timelines", TIMELINE_KEYS, shape=in_buckets,
                            trigger=trigger, layout=lambda rows: rows.repartitionByRange(*TIMELINE_KEYS).sortWithinPartitions("bucket")),
            L.start_top_users(L.user_counts_stream(posts), f"{base}/top", f"{base}/checkpoint-top", k, with_share=True, trigger=trigger)]


def refresh_rows(hits: DataFrame, top: DataFrame, timelines: DataFrame) -> DataFrame:
    """One refresh: ``top_user`` rows with shares, ``timeline`` and ``total`` rows per open page.

    Names that nobody posted under have a total of zero and no timeline.
    """
    def shaped(df: DataFrame, kind: str) -> DataFrame:
        df = df.withColumn("kind", F.lit(kind))
        return df.select(*((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in REFRESH_COLUMNS.items()))

    names = D.timeline_requests(hits).where(F.col("user").isNotNull()).select("user").distinct()
    names = store.staged(names.withColumn("bucket", user_bucket(user_col(names), TIMELINE_BUCKETS)), "open_pages")
    wanted = [r.bucket for r in names.select("bucket").distinct().collect()]
    shown = timelines.where(F.col("bucket").isin(wanted)).join(names.where("user <> ''"), ["bucket", "user"], "left_semi")
    counts = shown.groupBy("user").agg(F.sum("tweet_count").alias("total"))
    per_name = names.join(counts, "user", "left").select("user", F.coalesce("total", F.lit(0)).cast("bigint").alias("tweet_count"))
    return shaped(top, "top_user").unionByName(shaped(shown, "timeline")).unionByName(shaped(per_name.withColumn("label", total_label(F.col("tweet_count"))), "total"))


def start_refresh(hits: DataFrame, tables: str, root: str, checkpoint: str, update: Callable[[], list[StreamingQuery]] | None = None,
                  trigger: str = REFRESH_TRIGGER) -> StreamingQuery:
    """Start refreshing on a stream of dashboard requests, from what ``start_tables`` keeps under ``tables``.

    ``update`` starts queries that take in new posts and end; each refresh
    waits for them. Without it, the tables are as current as the queries that
    keep them running elsewhere.
    """
    spark = hits.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        for query in update() if update else []:
            await_idle(query)
        rows = refresh_rows(batch, L.read_snapshot(spark, f"{tables}/top"), L.read_keyed(spark, f"{tables}/timelines", TIMELINE_KEYS))
        store.replace_table(rows.withColumn("refresh", F.lit(batch_id).cast("bigint")).hint("rebalance"), root, sequence=batch_id)

    return (hits.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


def read_refreshes(spark: SparkSession, root: str) -> DataFrame:
    """Every published refresh, once: a replayed micro-batch may have published its refresh again."""
    by_refresh = {store.version_sequence(path): path for path in store.committed_versions(spark, root)}
    return spark.read.parquet(*by_refresh.values())


LOOKUP_TRIGGER = "1 second"


def write_user_totals(posts: DataFrame, root: str) -> None:
    """Per-user totals of the store, laid out by user bucket for pruned lookups."""
    write_keyed_by_user(store.staged(A.user_counts(posts), "user_totals"), root)


def look_up(hits: DataFrame, keyed: DataFrame) -> DataFrame:
    """Each timeline request with the row of exactly the typed name, if there is one.

    Only the buckets of ``keyed`` that hold a requested name are read: their
    numbers become a partition filter. No request can name the empty user.
    """
    requests = D.timeline_requests(hits)
    requests = requests.withColumn("bucket", user_bucket(user_col(requests), bucket_count(keyed)))
    named = requests.where(F.col("user") != "")
    wanted = [r.bucket for r in named.select("bucket").distinct().collect()]
    found = keyed.where(F.col("bucket").isin(wanted) & (F.col("user") != ""))
    return requests.join(found, ["bucket", "user"], "left")


def total_answers(hits: DataFrame, totals: DataFrame) -> DataFrame:
    """Each timeline request with the typed name's total and label."""
    total = F.coalesce(F.col("tweet_count"), F.lit(0)).cast("bigint")
    return look_up(hits, totals).select("requested_at", "session_id", "user", total.alias("total"),
                                        total_label(total).alias("label"))


def timeline_answers(hits: DataFrame, timelines: DataFrame) -> DataFrame:
    """Each timeline request with the typed name's posts per day as a JSON array, empty for unknown names."""
    return look_up(hits, timelines).select("requested_at", "session_id", "user",
                                           F.coalesce("json", F.lit("[]")).alias("json"))


def start_answers(hits: DataFrame, answer: Callable[[DataFrame, DataFrame], DataFrame], keyed_root: str,
                  root: str, checkpoint: str, trigger: str = LOOKUP_TRIGGER) -> StreamingQuery:
    """Answer streamed requests from the current version of the table at ``keyed_root``.

    Each micro-batch's answers are added to the results under ``root`` and
    never rewritten; ``live.read_appended`` reads them, a replayed one once.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store.log_append(answer(batch, store.read_current(batch.sparkSession, keyed_root)), root, batch_id)

    return (hits.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())
