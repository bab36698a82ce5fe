"""Streams: several landed files, a stop and restart from the checkpoint, copies and
late rows; results equal the batch answer over the same rows."""

import os
import random
import re
import shutil
import tempfile

from marketlens.sources import schemas
from marketlens.streaming import jobs
from marketlens.streaming.sources import landed_files
from tests.tables import ts


def _land(spark, folder, name, rows, part):
    (spark.createDataFrame(rows, schemas.BY_TABLE[name]).coalesce(1)
     .write.mode("overwrite").parquet(f"{folder}/{name}-{part}"))
    return folder


def _stream(spark, folder, name):
    return landed_files(spark, f"{folder}/{name}-*", schemas.BY_TABLE[name])


def _run(start, stream, out, **kw):
    q = start(stream, out, f"{out}/_checkpoint", trigger=jobs.AVAILABLE_NOW, **kw)
    q.awaitTermination()


def test_topic_counts_survive_restart_and_keep_late_records(spark):
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    def m(off, s, v):
        return ("cart-events", 0, off, None, v, ts(s))

    _land(spark, land, "topic_messages", [m(0, 0, "a,b"), m(1, 30, None), m(1, 30, None)], 1)
    _run(jobs.start_topic_minute_counts, _stream(spark, land, "topic_messages"), out)
    # Second file after a restart: a copy of an earlier record and a record 10 minutes late.
    _land(spark, land, "topic_messages", [m(1, 30, None), m(2, 900, "c"), m(3, 300, "d")], 2)
    _run(jobs.start_topic_minute_counts, _stream(spark, land, "topic_messages"), out)
    got = {(r.window_start, r.message_count, r.null_values)
           for r in jobs.topic_minute_counts_result(spark, out).collect()}
    assert got == {(ts(0).replace(tzinfo=None), 2, 1), (ts(300).replace(tzinfo=None), 1, 0),
                   (ts(900).replace(tzinfo=None), 1, 0)}


def test_batch_token_counts_are_per_window_not_cumulative(spark):
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    base = 1488607200  # 2017-03-04 06:00 UTC, a multiple of 12 seconds
    assert base % 12 == 0
    _land(spark, land, "word_lines", [(1, ts(0), "ok"), (2, ts(11), "ok")], 1)
    _run(jobs.start_batch_token_counts, _stream(spark, land, "word_lines"), out, show_rows=0)
    _land(spark, land, "word_lines", [(3, ts(12), "ok")], 2)
    _run(jobs.start_batch_token_counts, _stream(spark, land, "word_lines"), out, show_rows=0)
    got = sorted((r.window_start, r.token_count)
                 for r in jobs.batch_token_counts_result(spark, out).collect())
    assert [c for _, c in got] == [2, 1]


def test_sliding_counts_one_token_fills_every_window_once(spark):
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    _land(spark, land, "topic_messages", [("web-activity", 0, 0, "k", "tok", ts(7))], 1)
    _run(jobs.start_sliding_token_counts, _stream(spark, land, "topic_messages"), out)
    rows = jobs.sliding_token_counts_result(spark, out).collect()
    assert len(rows) == 300 and {r.token_count for r in rows} == {1}
    starts = sorted(r.window_start for r in rows)
    assert starts[-1] == ts(7).replace(tzinfo=None)


def test_sliding_counts_match_brute_force(spark):
    rnd = random.Random(7)
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    rows = [("search-terms", 1, i, None, ",".join(rnd.choice("xyz") for _ in range(rnd.randint(0, 3))),
             ts(rnd.randint(0, 40))) for i in range(60)]
    _land(spark, land, "topic_messages", rows, 1)
    _run(jobs.start_sliding_token_counts, _stream(spark, land, "topic_messages"), out,
         slide_seconds=2)
    got = {(r.window_start, r.token): r.token_count
           for r in jobs.sliding_token_counts_result(spark, out, length_seconds=10,
                                                     slide_seconds=2).collect()}
    want = {}
    for _, _, _, _, value, t in rows:
        toks = value.rstrip(",").split(",") if value.rstrip(",") else ([""] if value == "" else [])
        sec = int(t.timestamp())
        for w in range(sec - sec % 2 - 8, sec - sec % 2 + 1, 2):
            for tok in toks:
                key = (ts(w - 1488607200).replace(tzinfo=None), tok)
                want[key] = want.get(key, 0) + 1
    assert got == want


def test_windows_appear_with_each_micro_batch_and_late_records_correct_them(spark, capsys):
    rnd = random.Random(3)
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")

    def batch(part, seconds):
        rows = [("search-terms", part, i, None, ",".join(rnd.choice("vwxyz") for _ in range(rnd.randint(0, 3))), ts(s))
                for i, s in enumerate(seconds)]
        _land(spark, land, "topic_messages", rows, part)
        _run(jobs.start_sliding_token_counts, _stream(spark, land, "topic_messages"), out, length_seconds=10, slide_seconds=2)

    def whole():
        return sorted(jobs.sliding_token_counts_result(spark, out, 10, 2).collect())

    def live(first=-10, last=9000):
        return sorted(jobs.live_token_counts(spark, out, ts(first), ts(last), 10, 2).collect())

    assert live() == []
    batch(1, [rnd.randint(0, 60) for _ in range(40)] + [3595, 3599])
    assert live() == whole() != []
    batch(2, [3601, 3604] + [rnd.randint(7000, 7040) for _ in range(20)])
    assert live() == whole()
    batch(3, [7041] + [rnd.randint(20, 40) for _ in range(5)] + [3598])  # most are an hour or two late
    assert live() == whole()
    assert live(3590, 3600) == [r for r in whole() if ts(3590) <= r.window_start.replace(tzinfo=ts(0).tzinfo) <= ts(3600)]
    assert capsys.readouterr().out.count(" | ") == 3


def test_person_records_stream_equals_batch_job(spark):
    from marketlens.plans import people as people_jobs
    from tests.tables import write_tables
    # Made-up name records for the test.
    rows = [(1, ts(0), "KI,F,1987,Avela,312"), (2, ts(3), "KI,F,x,Avela,3"),
            (3, ts(9), "NY,M,1950,Bo,2"), (3, ts(9), "NY,M,1950,Bo,2"), (4, ts(25), "NY,F,1960,Cy")]
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    _land(spark, land, "person_lines", rows[:3], 1)
    _run(jobs.start_person_records, _stream(spark, land, "person_lines"), out, show_rows=0)
    _land(spark, land, "person_lines", rows[3:], 2)
    _run(jobs.start_person_records, _stream(spark, land, "person_lines"), out, show_rows=0)
    streamed = jobs.person_records_result(spark, out).drop("batch_start")
    batch = people_jobs.enrich_person_records_job(spark, write_tables(spark, {"person_lines": rows}))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    starts = {r.line_id: r.batch_start for r in jobs.person_records_result(spark, out).collect()}
    assert starts[3] == ts(0).replace(tzinfo=None) and starts[4] == ts(20).replace(tzinfo=None)
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r.line_id for r in quarantined] == [2]


def test_event_time_counts_drop_posts_behind_the_watermark(spark):
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    def p(i, posted, text):
        return (i, ts(posted), ts(posted + 1), "u", "en", text)

    _land(spark, land, "posts", [p(1, 0, "#a"), p(2, 3600, "#b")], 1)
    _run(jobs.start_hashtag_counts_event_time, _stream(spark, land, "posts"), out)
    # Posted 50 minutes before the newest post seen: behind the 10-minute watermark.
    _land(spark, land, "posts", [p(3, 600, "#late"), p(4, 7200, "#c")], 2)
    _run(jobs.start_hashtag_counts_event_time, _stream(spark, land, "posts"), out)
    tags = {r.hashtag for r in jobs.hashtag_counts_event_time_result(spark, out).collect()}
    assert tags == {"#a", "#b", "#c"}


def test_batch_sql_registers_requests_table(spark):
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    # Made-up name records for the test.
    _land(spark, land, "person_lines", [(1, ts(0), "A,F,1,Ann,2"), (2, ts(1), "B,M,2,Ann"),
                                        (3, ts(2), "C,F,3"), (4, ts(7), "D,F,4,Bo")], 1)
    _run(jobs.start_batch_sql, _stream(spark, land, "person_lines"), out,
         query=jobs.NAME_COUNTS_QUERY, name="counts")
    got = sorted((r.batch_start, r.name, r.request_count)
                 for r in jobs.read_batches(spark, out, "counts", "x int").collect())
    assert got == [(ts(0).replace(tzinfo=None), "Ann", 2), (ts(5).replace(tzinfo=None), "Bo", 1)]


def test_kafka_columns_decode_keys_and_values_as_text(spark):
    from marketlens.streaming.sources import from_kafka_columns
    raw = spark.createDataFrame(
        [("cart-events", 2, 41, bytearray(b"device-1"), bytearray("a,\xc3\xa9,b".encode("latin-1")),
          ts(0)), ("cart-events", 2, 42, None, None, ts(1))],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    got = from_kafka_columns(raw).collect()
    assert got[0].msg_key == "device-1" and got[0].msg_value == "a,é,b"
    assert got[1].msg_key is None and got[1].msg_value is None
    assert [c for c in from_kafka_columns(raw).columns] == [
        "topic", "kafka_partition", "msg_offset", "msg_key", "msg_value", "msg_ts"]


def test_message_values_stream_keeps_each_position_once(spark):
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    def m(t, off, v):
        return (t, 0, off, "k", v, ts(off))

    _land(spark, land, "topic_messages", [m("cart-events", 0, "a"), m("other", 0, "x")], 1)
    _run(jobs.start_message_values, _stream(spark, land, "topic_messages"), out)
    _land(spark, land, "topic_messages", [m("cart-events", 0, "a"), m("cart-events", 1, "")], 2)
    _run(jobs.start_message_values, _stream(spark, land, "topic_messages"), out)
    got = sorted((r.topic, r.msg_offset, r.msg_value)
                 for r in jobs.message_values_result(spark, out).collect())
    assert got == [("cart-events", 0, "a"), ("cart-events", 1, ""), ("other", 0, "x")]
    assert "msg_key" not in jobs.message_values_result(spark, out).columns


def test_trending_console_shows_each_window(spark, capsys):
    land = tempfile.mkdtemp(prefix="land-")
    out = tempfile.mkdtemp(prefix="out-")
    def p(i, s, text):
        return (i, ts(s), ts(s), "u", None, text)

    _land(spark, land, "posts", [p(1, 0, "#old #old"), p(2, 400, "#new"), p(3, 401, "#new #x")], 1)
    _run(jobs.start_trending_hashtags, _stream(spark, land, "posts"), out)
    shown = capsys.readouterr().out
    lines = shown.strip().splitlines()
    assert len(lines) == 151 and lines[0].endswith("| #old 2") and lines[-1].endswith("| #new 2, #x 1")
    top = [(r.window_start, r.position, r.hashtag, r.tag_count)
           for r in jobs.trending_hashtags_result(spark, out).collect()]
    assert (ts(400 - 298).replace(tzinfo=None), 1, "#new", 2) in top


def test_posts_and_batch_sql_resume_without_loss_or_repeats(spark):
    land = tempfile.mkdtemp(prefix="land-")
    out_posts = tempfile.mkdtemp(prefix="out-")
    out_sql = tempfile.mkdtemp(prefix="out-")

    def post(i, s):
        return (i, ts(s), ts(s), "u%d" % i, None, "text %d\nsecond line" % i)

    def person(i, s, line):
        return (i, ts(s), line)

    _land(spark, land, "posts", [post(1, 0), post(2, 5), post(2, 5)], 1)
    # Made-up name records for the test.
    _land(spark, land, "person_lines", [person(1, 0, "A,F,1,Ann"), person(2, 1, "B,M,2")], 1)
    _run(jobs.start_posts, _stream(spark, land, "posts"), out_posts)
    _run(jobs.start_batch_sql, _stream(spark, land, "person_lines"), out_sql)
    _land(spark, land, "posts", [post(2, 5), post(3, 9)], 2)
    _land(spark, land, "person_lines", [person(1, 0, "A,F,1,Ann"), person(3, 6, "C,F,3,Cy,9")], 2)
    _run(jobs.start_posts, _stream(spark, land, "posts"), out_posts)
    _run(jobs.start_batch_sql, _stream(spark, land, "person_lines"), out_sql)
    posts = sorted((r.post_id, r.text) for r in jobs.posts_result(spark, out_posts).collect())
    assert posts == [(1, "text 1\nsecond line"), (2, "text 2\nsecond line"),
                     (3, "text 3\nsecond line")]
    requests = sorted((r.line_id, r.state, r.name) for r in
                      jobs.read_batches(spark, out_sql, "result", "x int").collect())
    assert requests == [(1, "A", "Ann"), (3, "C", "Cy")]


def test_console_view_runs_to_completion(spark):
    from marketlens.streaming.sources import start_console
    land = tempfile.mkdtemp(prefix="land-")
    _land(spark, land, "word_lines", [(1, ts(0), "ok ok"), (2, ts(1), "")], 1)
    stream = _stream(spark, land, "word_lines")
    query = start_console(stream, rows=10, trigger="1 second",
                          checkpoint=tempfile.mkdtemp(prefix="ckpt-"))
    try:
        query.processAllAvailable()
        assert query.exception() is None
        assert query.lastProgress is not None and query.lastProgress["numInputRows"] == 2
    finally:
        query.stop()


def test_late_files_lose_no_record_and_folders_read_like_files(spark):
    # The newest hour lands first, each file in a micro-batch of its own.
    from tests.tables import write_tables
    rows = [("t%d" % (i % 4), 0, i, None, "a,b", ts(3600 * (9 - i // 10) + i)) for i in range(100)]
    land, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    for part in range(5):
        _land(spark, land, "topic_messages", rows[part * 20:part * 20 + 25], part)
        _run(jobs.start_topic_minute_counts, _stream(spark, land, "topic_messages"), out)
    got = jobs.topic_minute_counts_result(spark, out)
    assert got.agg({"message_count": "sum"}).first()[0] == 100
    single = write_tables(spark, {"topic_messages": rows})
    folder = tempfile.mkdtemp(prefix="parts-")
    spark.createDataFrame(rows, schemas.BY_TABLE["topic_messages"]).repartition(4).write.parquet(
        f"{folder}/topic_messages.parquet")
    part = next(p for p in os.listdir(f"{single}/topic_messages.parquet") if p.endswith(".parquet"))
    lone = tempfile.mkdtemp(prefix="lone-")
    shutil.copy(f"{single}/topic_messages.parquet/{part}", f"{lone}/topic_messages.parquet")
    want = sorted(got.collect())
    for d in (single, folder, lone):
        assert sorted(jobs.stream_topic_minute_counts_job(spark, d).collect()) == want
    assert jobs.stream_sliding_token_counts_job(spark, lone).where("token = 'a'").count() > 0


def test_top_lists_by_language_keep_null_apart(spark):
    rows = [(ts(0).replace(tzinfo=None), lang, tag, n) for lang, tag, n in
            [("en", "#a", 3), ("en", "#b", 1), (None, "#b", 2), ("", "#c", 1)]]
    panes = spark.createDataFrame(rows, jobs.PANE_SCHEMA)
    got = {(r.lang, r.position, r.hashtag, r.tag_count) for r in jobs.trending_hashtags(
        panes, 4, 2, 1, by_language=True).collect()}
    assert got == {("en", 1, "#a", 3), (None, 1, "#b", 2), ("", 1, "#c", 1)}


def test_runs_are_gathered_by_block_without_another_shuffle(spark):
    # Some panes come twice, as from two micro-batches.
    rows = [(ts(2 * (i % 7)).replace(tzinfo=None), lang, tag, 1) for i in range(10) for lang, tag in [("en", "#a"), (None, "#b")]]
    panes = spark.createDataFrame(rows, jobs.PANE_SCHEMA)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        top = jobs.trending_hashtags(panes, 4, 2, by_language=True)
        shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", top._jdf.queryExecution().executedPlan().toString()))
        got = {(r.window_start, r.lang, r.hashtag): r.tag_count for r in top.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "_by, hashtag, _b" in shuffles and not [s for s in shuffles if "hashtag" in s and ("_block" in s or "_t" in s)]
    assert got == {(ts(2 * w).replace(tzinfo=None), lang, tag): sum(i % 7 in (w, w + 1) for i in range(10))
                   for w in range(-1, 7) for lang, tag in [("en", "#a"), (None, "#b")]}
