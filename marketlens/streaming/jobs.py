"""Streaming jobs over posts, name-record lines, text lines and a message log.

Pattern shared by the jobs: Spark's state store drops the records that an earlier micro-batch
held, and ``foreachBatch`` writes the rows of the others, or their *partial* aggregate, to
``<out>/<name>`` by hour of event time and batch.  A replayed batch replaces its own rows.
Results are the partial aggregates summed on read.  Every record counts, however late it
arrives, and no window is held back: the keys of records seen never expire.  They lie in
RocksDB on the executors' disks, where a lookup costs the same however many there are, and
each micro-batch adds only its own to the checkpoint.

Each ``start_*`` function takes a streaming DataFrame (landed files, socket or Kafka,
see ``sources``) and returns the running ``StreamingQuery``; each ``*_result`` reads
the job's output as a batch DataFrame; each ``*_job(spark, data_dir)`` replays a
landed table through the job until it is consumed and returns the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from marketlens.functions.strings import COMMA, SPACE, split_tokens
from marketlens.operators import people, tokens
from marketlens.operators.windows import count_runs, sliding_counts, sliding_top_k, tumbling_start
from marketlens.session import new_run_dir
from marketlens.streaming.sources import landed_table

AVAILABLE_NOW = "availableNow"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOG_POSITION = ["topic", "kafka_partition", "msg_offset"]


# --------------------------------------------------------------------------- plumbing


def _start(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger in (None, AVAILABLE_NOW):
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def event_hour(time: Column | str) -> Column:
    """The hour of a timestamp as a number ``yyyyMMddHH``; 0 when it is null."""
    return F.coalesce(F.date_format(time, "yyyyMMddHH").cast("int"), F.lit(0))


def _hours_between(first: Column, last: Column) -> Column:
    return F.transform(F.sequence(F.date_trunc("hour", first), last, F.expr("INTERVAL 1 HOUR")), event_hour)


def write_batch(df: DataFrame, out: str, name: str, batch_id: int, time: str | None = None) -> None:
    """Write one micro-batch's rows below the hours of their ``time``; replaying the batch
    overwrites them."""
    (df.withColumn("event_hour", event_hour(time) if time else F.lit(0)).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_hour", "batch_id").parquet(f"{out}/{name}"))


def _stored(spark: SparkSession, out: str, name: str, hours: Sequence[int] | None = None) -> DataFrame | None:
    """What micro-batches wrote as ``name``, or None before the first row.  With ``hours`` only
    their folders are opened, however many others there are."""
    folder = f"{out}/{name}"
    some = "" if hours is None else "/event_hour={" + ",".join(map(str, hours)) + "}"
    try:
        return spark.read.option("basePath", folder).parquet(folder + some)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_batches(spark: SparkSession, out: str, name: str, schema: StructType | str) -> DataFrame:
    """All micro-batch outputs of ``name`` as one table (empty before the first row)."""
    rows = _stored(spark, out, name)
    return spark.createDataFrame([], schema) if rows is None else rows.drop("event_hour", "batch_id")


def _start_records(stream: DataFrame, checkpoint: str, trigger: str | None, keys: list[str],
                   write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Run ``write`` on the records of every micro-batch whose ``keys`` no earlier one held."""
    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        try:
            write(fresh, batch_id)
        finally:
            fresh.unpersist()

    return _start(stream.dropDuplicates(keys).writeStream.foreachBatch(each), checkpoint, trigger)


def stream_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session sharing ``spark``'s context whose shuffle and state-store partitions
    equal the cluster's parallelism (or ``partitions``).

    Streaming plans run without adaptive coalescing and fix the number of state
    partitions at the first start, so a batch-sized default (hundreds of partitions)
    would make every micro-batch commit that many state files.  State lies in RocksDB and
    its changes in the checkpoint, so a micro-batch's time does not depend on its size.
    """
    session = spark.newSession()
    for name, value in STATE_SETTINGS.items():
        session.conf.set(name, value)
    n = partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(n))
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session


def _replay(spark: SparkSession, data_dir: str, table: str, job: str,
            start: Callable[..., StreamingQuery], **kw) -> str:
    """Run a job over a landed table until it is consumed; return its output folder."""
    out = new_run_dir(spark, job)
    query = start(landed_table(stream_session(spark), data_dir, table), out,
                  f"{out}/_checkpoint", trigger=AVAILABLE_NOW, **kw)
    query.awaitTermination()
    return out


# ------------------------------------------------------------------- record streams


def start_posts(posts: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Each distinct post's id, arrival time and text, stored once."""
    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, out, "posts", batch_id, "received_at")

    return _start_records(posts.select("post_id", "received_at", "text"), checkpoint, trigger, ["post_id"], write)


def posts_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "posts", "post_id bigint, received_at timestamp, text string")


def stream_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts read as a stream, one row per distinct post."""
    return posts_result(spark, _replay(spark, data_dir, "posts", "stream_posts", start_posts))


def start_message_values(messages: DataFrame, out: str, checkpoint: str,
                         trigger: str | None = None, topics: Sequence[str] | None = None) -> StreamingQuery:
    """String values of the records of ``topics`` (all by default), keys dropped, each log
    position stored once."""
    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, out, "values", batch_id, "msg_ts")

    return _start_records(_of_topics(messages, topics), checkpoint, trigger, LOG_POSITION, write)


def _of_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    rows = messages.select(*LOG_POSITION, "msg_ts", "msg_value")
    return rows if topics is None else rows.where(F.col("topic").isin(list(topics)))


def message_values_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "values", "topic string, kafka_partition int, msg_offset bigint, "
                        "msg_ts timestamp, msg_value string")


def stream_message_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log read as a stream: every record's value, once per position."""
    return message_values_result(
        spark, _replay(spark, data_dir, "topic_messages", "stream_message_values",
                       start_message_values))


PERSON_RECORD_SCHEMA = ("batch_start timestamp, line_id bigint, state string, gender string, "
                        "year int, name string, phone string")


def start_person_records(lines: DataFrame, out: str, checkpoint: str,
                         trigger: str | None = "10 seconds", batch_seconds: int = 10,
                         show_rows: int = 10) -> StreamingQuery:
    """Parse name-record lines into typed records with a synthetic phone.

    Valid records go to ``<out>/records`` with the start of their ``batch_seconds``
    window of arrival; invalid lines go to ``<out>/quarantine``.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("batch_start", tumbling_start("received_at", batch_seconds))
        records = people.person_records(rows, keep=("batch_start",))
        write_batch(records, out, "records", batch_id, "batch_start")
        write_batch(people.invalid_lines(rows, keep=("batch_start",)), out, "quarantine", batch_id, "batch_start")
        if show_rows:
            records.show(show_rows, truncate=False)

    return _start_records(lines.select("line_id", "received_at", "line"), checkpoint, trigger, ["line_id"], write)


def person_records_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "records", PERSON_RECORD_SCHEMA)


def stream_person_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-record lines read as a stream and parsed in 10-second batches."""
    return person_records_result(
        spark, _replay(spark, data_dir, "person_lines", "stream_person_records",
                       start_person_records, show_rows=10))


# -------------------------------------------------------------------- SQL per batch

REQUESTS_QUERY = "select * from requests"
NAME_COUNTS_QUERY = ("select batch_start, name, count(*) as request_count "
                     "from requests group by batch_start, name")


def start_batch_sql(lines: DataFrame, out: str, checkpoint: str, query: str = REQUESTS_QUERY,
                    name: str = "result", trigger: str | None = "5 seconds",
                    batch_seconds: int = 5) -> StreamingQuery:
    """Each micro-batch's name-record lines (at least four fields) become the temporary
    table ``requests(batch_start, line_id, state, gender, name)``; the SQL text
    ``query`` runs over it and its rows are written to ``<out>/<name>``."""
    def write(rows: DataFrame, batch_id: int) -> None:
        f = people.with_fields(rows).where(F.col("field_count") >= 4)
        requests = f.select(tumbling_start("received_at", batch_seconds).alias("batch_start"),
                            "line_id", F.get(F.col("fields"), 0).alias("state"),
                            F.get(F.col("fields"), 1).alias("gender"), F.get(F.col("fields"), 3).alias("name"))
        requests.createOrReplaceTempView("requests")
        write_batch(requests.sparkSession.sql(query), out, name, batch_id)

    return _start_records(lines.select("line_id", "received_at", "line"), checkpoint, trigger, ["line_id"], write)


def stream_batch_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-record stream exposed per batch as table ``requests``, queried with SQL."""
    out = _replay(spark, data_dir, "person_lines", "stream_batch_sql", start_batch_sql)
    return read_batches(spark, out, "result", "batch_start timestamp, line_id bigint, "
                        "state string, gender string, name string")


def stream_batch_name_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per name within each 5-second batch, counted by SQL per micro-batch;
    a window split over micro-batches is summed on read."""
    out = _replay(spark, data_dir, "person_lines", "stream_batch_name_counts", start_batch_sql,
                  query=NAME_COUNTS_QUERY, name="counts")
    parts = read_batches(spark, out, "counts",
                         "batch_start timestamp, name string, request_count bigint")
    return (parts.groupBy("batch_start", "name")
            .agg(F.sum("request_count").cast("long").alias("request_count")))


# ---------------------------------------------------------------------- token counts


def start_batch_token_counts(lines: DataFrame, out: str, checkpoint: str,
                             trigger: str | None = "12 seconds", window_seconds: int = 12,
                             show_rows: int = 10) -> StreamingQuery:
    """Space-separated token counts per ``window_seconds`` window of arrival; each
    window counted on its own."""
    def each(batch: DataFrame, batch_id: int) -> None:
        toks = batch.select(tumbling_start("received_at", window_seconds).alias("window_start"),
                            F.explode(split_tokens("line", SPACE)).alias("token"))
        counts = toks.groupBy("window_start", "token").agg(F.count("*").alias("token_count"))
        write_batch(counts, out, "counts", batch_id, "window_start")
        if show_rows:
            counts.show(show_rows, truncate=False)

    return _start(lines.select("received_at", "line").writeStream.foreachBatch(each),
                  checkpoint, trigger)


def batch_token_counts_result(spark: SparkSession, out: str, window_seconds: int = 12) -> DataFrame:
    parts = read_batches(spark, out, "counts",
                         "window_start timestamp, token string, token_count bigint")
    return (parts.groupBy("window_start", "token")
            .agg(F.sum("token_count").cast("long").alias("token_count"))
            .select("window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS"))
                    .alias("window_end"), "token", "token_count"))


def stream_batch_token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines read as a stream; token counts per 12-second batch."""
    out = _replay(spark, data_dir, "word_lines", "stream_batch_token_counts",
                  start_batch_token_counts)
    return batch_token_counts_result(spark, out)


def start_sliding_token_counts(messages: DataFrame, out: str, checkpoint: str,
                                trigger: str | None = "1 second", slide_seconds: int = 1,
                                topics: Sequence[str] | None = None, length_seconds: int = 300,
                                show: int = 10) -> StreamingQuery:
    """Comma-separated tokens of the message values of ``topics`` (all by default), counted
    over sliding windows of producer time.

    Counts are kept per slide-sized pane.  Every micro-batch publishes the windows that its
    records changed, late ones included (:func:`live_token_counts` reads them), and prints the
    ``show`` most frequent tokens of the newest window.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        toks = rows.select(tumbling_start("msg_ts", slide_seconds).alias("pane"),
                            F.explode(split_tokens("msg_value", COMMA)).alias("token"))
        write_batch(toks.groupBy("pane", "token").agg(F.count("*").alias("token_count")),
                    out, "panes", batch_id, "pane")
        _publish_token_windows(rows, out, batch_id, length_seconds, slide_seconds, show)

    return _start_records(_of_topics(messages, topics), checkpoint, trigger, LOG_POSITION, write)


def _publish_token_windows(rows: DataFrame, out: str, batch_id: int, length_seconds: int, slide_seconds: int,
                           show: int) -> None:
    """Write the counts of the windows that hold a pane of this micro-batch, as runs of windows
    with equal counts.  Only panes less than a window length away are read, and of these only
    the tokens that the micro-batch holds."""
    length = F.make_dt_interval(secs=F.lit(length_seconds))
    times = rows.where("msg_ts is not null")
    around = _hours_between(F.col("msg_ts") - length, F.col("msg_ts") + length)
    hours = [r.hour for r in times.select(F.explode(around).alias("hour")).distinct().collect()]
    stored = _stored(rows.sparkSession, out, "panes", hours) if hours else None
    if stored is None:
        return
    # A pane shares windows with panes of its own window-long block and of the two beside it.
    stored = stored.withColumn("block", F.floor(F.unix_seconds("pane") / length_seconds))
    changed = stored.where(F.col("batch_id") == batch_id).select(
        "token", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)).alias("block")).distinct()
    near = (stored.join(changed, ["token", "block"], "left_semi")
            .groupBy("token", "pane").agg(F.sum("token_count").alias("token_count")))
    runs = count_runs(near, "token", "pane", "token_count", length_seconds, slide_seconds)
    write_batch(runs.select("token", "token_count", F.timestamp_seconds(F.col("_from") * slide_seconds).alias("first_start"),
                            (F.col("_to") - F.col("_from")).alias("windows")), out, "windows", batch_id, "first_start")
    if show:
        newest = times.agg(F.max(tumbling_start("msg_ts", slide_seconds))).first()[0]
        top = (stored.where((F.col("pane") > F.lit(newest) - length) & (F.col("pane") <= F.lit(newest)))
               .groupBy("token").agg(F.sum("token_count").alias("n")).orderBy(F.desc("n"), "token").limit(show))
        print(newest, ", ".join(f"{r.token} {r.n}" for r in top.collect()), sep=" | ")


def live_token_counts(spark: SparkSession, out: str, first: datetime, last: datetime, length_seconds: int = 300,
                      slide_seconds: int = 1) -> DataFrame:
    """The windows that start from ``first`` to ``last``, as published so far; only files of
    their hours are opened.  Later records only add to a window, so its highest count is the
    latest.  Lengths must be those that the stream was started with."""
    length = F.make_dt_interval(secs=F.lit(length_seconds))
    hours = spark.range(1).select(_hours_between(F.lit(first) - length, F.lit(last))).first()[0]
    runs = _stored(spark, out, "windows", hours)
    if runs is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, token string, token_count bigint")
    start = F.unix_seconds("first_start")
    return (runs.select("token", "token_count", F.explode(F.sequence(
                start, start + (F.col("windows") - 1) * slide_seconds, F.lit(slide_seconds).cast("long"))).alias("start"))
            .select(F.timestamp_seconds("start").alias("window_start"),
                    F.timestamp_seconds(F.col("start") + length_seconds).alias("window_end"), "token", "token_count")
            .where(F.col("window_start").between(F.lit(first), F.lit(last)))
            .groupBy("window_start", "window_end", "token").agg(F.max("token_count").alias("token_count")))


def sliding_token_counts_result(spark: SparkSession, out: str, length_seconds: int = 300,
                                slide_seconds: int = 1) -> DataFrame:
    panes = read_batches(spark, out, "panes", "pane timestamp, token string, token_count bigint")
    return sliding_counts(panes, "token", "pane", "token_count", length_seconds, slide_seconds)


def stream_sliding_token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts over the last 300 seconds of the message log, every second."""
    out = _replay(spark, data_dir, "topic_messages", "stream_sliding_token_counts",
                  start_sliding_token_counts)
    return sliding_token_counts_result(spark, out)


# -------------------------------------------------------------------------- hashtags


def _post_tags(batch: DataFrame, *keep: str) -> DataFrame:
    t = tokens.explode_tokens(batch, "post_id", "text", SPACE, keep=keep)
    return tokens.hashtags(t).withColumnRenamed("token", "hashtag")


def start_trending_hashtags(posts: DataFrame, out: str, checkpoint: str,
                            trigger: str | None = "2 seconds", slide_seconds: int = 2,
                            length_seconds: int = 300, k: int = 10, show: bool = True,
                            by_language: bool = False) -> StreamingQuery:
    """Hashtag counts per language and slide-sized pane of arrival; the sliding top lists are
    assembled from the panes on read.

    After each micro-batch the console shows the top ``k`` hashtags of every window that
    ends with one of its panes, a line for each window (and language).  For that, only the panes of the
    batch's own hours and of the window length before them are read.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        tags = _post_tags(rows, "received_at", "lang")
        panes = (tags.groupBy(tumbling_start("received_at", slide_seconds).alias("pane"), "lang", "hashtag")
                 .agg(F.count("*").alias("tag_count")))
        write_batch(panes, out, "panes", batch_id, "pane")
        before = F.expr(f"INTERVAL {length_seconds - slide_seconds} SECONDS")
        ends = rows.agg(F.min(tumbling_start("received_at", slide_seconds)).alias("first"),
                        F.max(tumbling_start("received_at", slide_seconds)).alias("last"))
        first, last, hours = (ends.select("first", "last", _hours_between(F.col("first") - before, F.col("last"))).first()
                              if show else [None] * 3)
        if hours and (stored := _stored(rows.sparkSession, out, "panes", hours)) is not None:
            near = stored.where((F.col("pane") >= F.lit(first) - before) & (F.col("pane") <= F.lit(last)))
            top = trending_hashtags(near, length_seconds, slide_seconds, k, by_language).where(
                F.col("window_start").between(F.lit(first) - before, F.lit(last) - before))
            lines = top.groupBy("window_start", "window_end", *(["lang"] if by_language else [])).agg(F.array_join(F.transform(F.array_sort(F.collect_list(
                F.struct("position", "hashtag", "tag_count"))), lambda t: F.concat_ws(" ", t.hashtag, t.tag_count)),
                ", ").alias("top"))
            for line in lines.orderBy("window_start").toLocalIterator():
                print(*line[:-1], line.top, sep=" | ")

    return _start_records(posts.select("post_id", "received_at", "lang", "text"), checkpoint, trigger,
                          ["post_id"], write)


PANE_SCHEMA = "pane timestamp, lang string, hashtag string, tag_count bigint"


def trending_hashtags(panes: DataFrame, length_seconds: int = 300, slide_seconds: int = 2, k: int = 10,
                      by_language: bool = False) -> DataFrame:
    """The top ``k`` hashtags of each sliding window, or of each window and language."""
    keys = ["pane", "hashtag", *(["lang"] if by_language else [])]
    counts = panes.groupBy(*keys).agg(F.sum("tag_count").alias("tag_count"))
    return sliding_top_k(counts, "hashtag", "pane", "tag_count", length_seconds, slide_seconds, k,
                         by="lang" if by_language else None)


def trending_hashtags_result(spark: SparkSession, out: str, length_seconds: int = 300,
                             slide_seconds: int = 2, k: int = 10, by_language: bool = False) -> DataFrame:
    return trending_hashtags(read_batches(spark, out, "panes", PANE_SCHEMA), length_seconds, slide_seconds, k,
                             by_language)


def stream_trending_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hashtags over the last 300 seconds of the post stream, every 2 seconds."""
    out = _replay(spark, data_dir, "posts", "stream_trending_hashtags", start_trending_hashtags)
    return trending_hashtags_result(spark, out)


def start_hashtag_counts_event_time(posts: DataFrame, out: str, checkpoint: str,
                                    trigger: str | None = None, window: str = "5 minutes",
                                    lateness: str = "10 minutes") -> StreamingQuery:
    """Hashtag counts per window of posting time, in update mode: every micro-batch writes the
    new counts of the windows it changed, so the newest windows appear at once.  Posts that
    arrive behind the watermark (latest posting time seen minus ``lateness``) are dropped."""
    rows = posts.withWatermark("posted_at", lateness).dropDuplicates(["post_id", "posted_at"])
    counts = (_post_tags(rows, "posted_at")
              .groupBy(F.window("posted_at", window), "hashtag")
              .agg(F.count("*").alias("tag_count"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "hashtag", "tag_count"))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, "counts", batch_id, "window_start")

    return _start(counts.writeStream.foreachBatch(each).outputMode("update"), checkpoint, trigger)


def hashtag_counts_event_time_result(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of each window and hashtag: counts only grow."""
    parts = read_batches(spark, out, "counts", "window_start timestamp, window_end timestamp, hashtag string, "
                         "tag_count bigint")
    return parts.groupBy("window_start", "window_end", "hashtag").agg(F.max("tag_count").alias("tag_count"))


def stream_hashtag_counts_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts per 5-minute window of posting time behind a 10-minute watermark."""
    out = _replay(spark, data_dir, "posts", "stream_hashtag_counts_event_time",
                  start_hashtag_counts_event_time)
    return hashtag_counts_event_time_result(spark, out)


def trending_hashtags_by_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hashtags of each post language over the last 300 seconds, every 2 seconds."""
    out = _replay(spark, data_dir, "posts", "trending_hashtags_by_language", start_trending_hashtags,
                  by_language=True)
    return trending_hashtags_result(spark, out, by_language=True)


# ------------------------------------------------------------------- message counts


def start_topic_minute_counts(messages: DataFrame, out: str, checkpoint: str,
                              trigger: str | None = "1 minute") -> StreamingQuery:
    """Distinct records and null values per topic and minute of producer time."""
    def write(rows: DataFrame, batch_id: int) -> None:
        counts = (rows.groupBy("topic", tumbling_start("msg_ts", 60).alias("window_start"))
                  .agg(F.count("*").alias("message_count"),
                       F.count_if(F.col("msg_value").isNull()).alias("null_values")))
        write_batch(counts, out, "counts", batch_id, "window_start")

    return _start_records(_of_topics(messages, None), checkpoint, trigger, LOG_POSITION, write)


def topic_minute_counts_result(spark: SparkSession, out: str) -> DataFrame:
    parts = read_batches(spark, out, "counts", "topic string, window_start timestamp, "
                         "message_count bigint, null_values bigint")
    return (parts.groupBy("topic", "window_start")
            .agg(F.sum("message_count").cast("long").alias("message_count"),
                 F.sum("null_values").cast("long").alias("null_values")))


def stream_topic_minute_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic per minute of producer time, from the message log stream."""
    out = _replay(spark, data_dir, "topic_messages", "stream_topic_minute_counts",
                  start_topic_minute_counts)
    return topic_minute_counts_result(spark, out)


# ------------------------------------------------------------------ device sessions

VISIT_SCHEMA = ("msg_key string, pane timestamp, first_ts timestamp, last_ts timestamp, message_count bigint, "
                "search_count bigint, cart_count bigint, first_search timestamp, last_cart timestamp")
SESSION_GAP_SECONDS = 30 * 60


def start_device_sessions(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = "1 minute",
                          gap_seconds: int = SESSION_GAP_SECONDS, search_topic: str = "search-terms",
                          cart_topic: str = "cart-events") -> StreamingQuery:
    """Summarise each device's records per pane of producer time as long as the gap that
    ends a session.

    Two records of one pane are never further apart than the gap, so they share a
    session, and a busy device costs one row per pane, whatever its number of records.
    """
    search, cart = F.col("topic") == search_topic, F.col("topic") == cart_topic

    def write(rows: DataFrame, batch_id: int) -> None:
        panes = rows.groupBy("msg_key", tumbling_start("msg_ts", gap_seconds).alias("pane")).agg(
            F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts"), F.count("*").alias("message_count"),
            F.count_if(search).alias("search_count"), F.count_if(cart).alias("cart_count"),
            F.min(F.when(search, F.col("msg_ts"))).alias("first_search"),
            F.max(F.when(cart, F.col("msg_ts"))).alias("last_cart"))
        write_batch(panes, out, "panes", batch_id, "pane")

    rows = messages.select(*LOG_POSITION, "msg_ts", "msg_key").where(F.col("msg_key").isNotNull())
    return _start_records(rows, checkpoint, trigger, LOG_POSITION, write)


def _merged(panes: DataFrame, *keys: str) -> DataFrame:
    return panes.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in ("first_ts", "first_search")],
        *[F.max(c).alias(c) for c in ("last_ts", "last_cart")],
        *[F.sum(c).cast("long").alias(c) for c in ("message_count", "search_count", "cart_count")])


def device_sessions_result(spark: SparkSession, out: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session.  Panes are joined while at most the gap lies between them; late
    records only change the panes, so the order of arrival does not matter."""
    panes = _merged(read_batches(spark, out, "panes", VISIT_SCHEMA), "msg_key", "pane")
    order = Window.partitionBy("msg_key").orderBy("pane")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(order))
    numbered = (panes.withColumn("starts", F.coalesce((gap > gap_seconds * 1_000_000).cast("int"), F.lit(0)))
                .withColumn("session", F.sum("starts").over(order)))
    return _merged(numbered, "msg_key", "session").select(
        "msg_key", F.col("first_ts").alias("session_start"), F.col("last_ts").alias("session_end"), "message_count",
        "search_count", "cart_count",
        F.coalesce(F.col("last_cart") > F.col("first_search"), F.lit(False)).alias("search_then_cart"))


def stream_device_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per device from the message log stream, and whether a search came before a
    cart event."""
    out = _replay(spark, data_dir, "topic_messages", "stream_device_sessions", start_device_sessions)
    return device_sessions_result(spark, out)


# ------------------------------- the same results stated in SQL (DuckDB), for the tests
# The final results of the replays, stated over the whole tables.

STREAM_POSTS_SQL = "SELECT DISTINCT post_id, received_at, text FROM posts"

STREAM_MESSAGE_VALUES_SQL = """SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts, msg_value
FROM topic_messages"""

_SQL_SPLIT_COMMA = """CASE WHEN line = '' THEN ['']
  WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"""

_REQUESTS = f"""f AS (SELECT line_id, received_at, {_SQL_SPLIT_COMMA} AS fields
  FROM (SELECT DISTINCT line_id, received_at, line FROM person_lines)),
requests AS (
  SELECT to_timestamp(floor(epoch(received_at) / 5) * 5) AS batch_start, line_id,
         fields[1] AS state, fields[2] AS gender, fields[4] AS name
  FROM f WHERE len(fields) >= 4)"""

STREAM_BATCH_SQL_SQL = f"WITH {_REQUESTS} SELECT * FROM requests"

STREAM_BATCH_NAME_COUNTS_SQL = f"""WITH {_REQUESTS}
SELECT batch_start, name, COUNT(*) AS request_count FROM requests GROUP BY 1, 2"""

STREAM_BATCH_TOKEN_COUNTS_SQL = """
WITH t AS (
  SELECT to_timestamp(floor(epoch(received_at) / 12) * 12) AS window_start,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS token
  FROM word_lines)
SELECT window_start, window_start + INTERVAL 12 SECOND AS window_end, token,
       COUNT(*) AS token_count
FROM t GROUP BY 1, 3"""

STREAM_TOPIC_MINUTE_COUNTS_SQL = """
SELECT topic, to_timestamp(floor(epoch(msg_ts) / 60) * 60) AS window_start,
       COUNT(*) AS message_count, COUNT(*) - COUNT(msg_value) AS null_values
FROM (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts, msg_value FROM topic_messages)
GROUP BY 1, 2"""

STREAM_SLIDING_TOKEN_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts, msg_value
           FROM topic_messages),
t AS (
  SELECT CAST(floor(epoch(msg_ts)) AS BIGINT) AS s,
         unnest(CASE WHEN msg_value = '' THEN ['']
                     WHEN regexp_replace(msg_value, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(msg_value, ',+$', ''), ',') END) AS token
  FROM m WHERE msg_value IS NOT NULL),
p AS (SELECT s, token, COUNT(*) AS c FROM t GROUP BY 1, 2),
w AS (SELECT s - k AS w, token, c FROM p, range(0, 300) AS r(k))
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 300) AS window_end, token,
       SUM(c) AS token_count
FROM w GROUP BY w, token"""

STREAM_TRENDING_HASHTAGS_SQL = """
WITH d AS (SELECT DISTINCT post_id, received_at, text FROM posts),
t AS (
  SELECT CAST(floor(epoch(received_at) / 2) AS BIGINT) AS s,
         unnest(CASE WHEN text = '' THEN ['']
                     WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END) AS tok
  FROM d),
p AS (SELECT s, tok AS hashtag, COUNT(*) AS c FROM t WHERE starts_with(tok, '#') GROUP BY 1, 2),
w AS (SELECT s - k AS w, hashtag, SUM(c) AS tag_count FROM p, range(0, 150) AS r(k) GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY w ORDER BY tag_count DESC, hashtag)
                     AS INTEGER) AS position FROM w)
SELECT to_timestamp(w * 2) AS window_start, to_timestamp(w * 2 + 300) AS window_end, position,
       hashtag, tag_count
FROM r WHERE position <= 10"""

STREAM_DEVICE_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_ts, msg_key FROM topic_messages
           WHERE msg_key IS NOT NULL),
g AS (SELECT *, COALESCE(msg_ts - LAG(msg_ts) OVER (PARTITION BY msg_key ORDER BY msg_ts) > INTERVAL 30 MINUTE,
                         FALSE) AS new FROM m),
s AS (SELECT *, SUM(CAST(new AS INTEGER)) OVER (PARTITION BY msg_key ORDER BY msg_ts) AS s FROM g)
SELECT msg_key, MIN(msg_ts) AS session_start, MAX(msg_ts) AS session_end, COUNT(*) AS message_count,
       COUNT(*) FILTER (topic = 'search-terms') AS search_count,
       COUNT(*) FILTER (topic = 'cart-events') AS cart_count,
       COALESCE(MAX(msg_ts) FILTER (topic = 'cart-events') > MIN(msg_ts) FILTER (topic = 'search-terms'), FALSE)
         AS search_then_cart
FROM s GROUP BY msg_key, s"""
