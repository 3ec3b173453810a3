"""The alert stream fed step by step through one running query, with lateness and restarts.

Quotes and rules below are made up for the test; dates are in January 2024, symbol A.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickertape.schemas import ARCHIVE_SCHEMA
from tickertape.sources.snapshots import FileRanges, SeenPositions, Snapshots
from tickertape.sources.topics import Topic, read_stream
from tickertape.streaming import jobs

SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
          "timestampType int")


def _quote(name, day, close, hour=0):
    date = None if day is None else f"2024-01-{day:02d}T{hour:02d}:00:00Z"
    return {"name": name, "date": date, "close": close}


def _rule(day, price):
    return {"name": "A", "priceConfig": price, "timestampConfig": f"2024-01-{day:02d}T00:00:00.000Z"}


STEPS = [
    ("q", [("q1", _quote("A", 10, 100)), ("q2", _quote("A", 11, 120)), ("q3", _quote("B", 11, 500))]),
    ("r", [("r1", _rule(12, 100))]),
    ("q", [("q4", _quote("A", 20, 99.99)), ("q5", _quote("A", 21, 130))]),
    ("r", [("r2", _rule(21, 125))]),
    ("q", [("q6", _quote("A", 21, 50, hour=6))]),
    ("q", [("q7", _quote("A", 5, 200)), ("q8", _quote("A", 20, 110, hour=12)), ("q9", _quote("A", None, 140))]),
    ("r", [("r3", _rule(22, 115))]),
]
EXPECTED_PAIRS = {("q1", "r1"), ("q2", "r1"), ("q5", "r1"), ("q5", "r2"), ("q8", "r1"), ("q9", "r1"),
                  ("q9", "r2"), ("q2", "r3"), ("q5", "r3"), ("q9", "r3")}
EXPECTED_PICKS = [("q2", "r1"), ("q5", "r1"), ("q5", "r2"), ("q8", "r1"), ("q5", "r3")]


def _offset(label):
    return int(label[1:])


def _write_step(spark, folder, messages):
    rows = [(None, json.dumps(m).encode(), "t", 0, _offset(label), dt.datetime(2024, 2, 1), 0)
            for label, m in messages]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _start(spark, run):
    q = jobs.quote_stream(read_stream(spark, Topic("data", folder=f"{run}/quotes"), starting="earliest"))
    r = jobs.rule_stream(read_stream(spark, Topic("config", folder=f"{run}/rules"), starting="earliest"))
    matches = jobs.alert_matches(q, r)
    outbox = jobs.outbox_writer(f"{run}/outbox")

    def write(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{run}/matches/batch_id={batch_id}")
        outbox(batch, batch_id)

    return matches.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/checkpoint").start()


def _seed(spark, run):
    # Both topic folders must exist before the subscription starts.
    empty = spark.createDataFrame([], SCHEMA)
    for sub in ("quotes", "rules"):
        empty.write.mode("overwrite").parquet(f"{run}/{sub}")


@pytest.mark.parametrize("restart_after", [None, 4])
def test_alert_stream_steps(spark, scratch, restart_after):
    run = scratch
    _seed(spark, run)
    query = _start(spark, run)
    for i, (kind, msgs) in enumerate(STEPS, start=1):
        _write_step(spark, f"{run}/{'quotes' if kind == 'q' else 'rules'}", msgs)
        query.processAllAvailable()
        if restart_after == i:
            query.stop()
            query = _start(spark, run)
    query.stop()
    pairs = [(f"q{r.q_offset}", f"r{r.r_offset}") for r in spark.read.parquet(f"{run}/matches").collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == EXPECTED_PAIRS
    notes = spark.read.parquet(f"{run}/outbox").orderBy("batch_id").collect()
    assert len(notes) == len(EXPECTED_PICKS)
    got = []
    for n in notes:
        m = spark.read.parquet(f"{run}/matches").where(F.col("batch_id") == n.batch_id)
        top = m.where((F.col("close") == n.close) & (F.col("priceConfig") == n.priceConfig)).first()
        got.append((f"q{top.q_offset}", f"r{top.r_offset}"))
    assert got == EXPECTED_PICKS
    first = notes[0].body
    assert first == ("Date: 2024-01-11 00:00:00\nClose: 120.0\nPrice Config: 100.0\n"
                     "Timestamp Config: 2024-01-12 00:00:00")


def test_stream_join_equals_batch_join(spark, odd_dir):
    from tickertape.plans.alerts import threshold_join
    stream = jobs.stream_threshold_join(spark, odd_dir).distinct()
    batch = threshold_join(spark, odd_dir)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0


def test_archive_ingest_is_idempotent(spark, odd_dir):
    from tickertape.plans.ingest import archive_projection
    rows = jobs.quote_archive_ingest(spark, odd_dir, max_files_per_trigger=1)
    keys = [(r.src_partition, r.src_offset) for r in rows.collect()]
    assert len(keys) == len(set(keys))
    ok = archive_projection(spark, odd_dir).where("status = 'ok'")
    assert len(keys) == ok.count()


def test_current_views_match_batch(spark, odd_dir):
    from tickertape.plans.alerts import current_threshold, rule_match_counts
    s = {r.name: r.asDict() for r in jobs.streaming_current_threshold(spark, odd_dir).collect()}
    b = {r.name: r.asDict() for r in current_threshold(spark, odd_dir).collect()}
    assert s == b
    counts = {(r.r_partition, r.r_offset): r.asDict() for r in jobs.streaming_match_counts(spark, odd_dir).collect()}
    want = {(r.r_partition, r.r_offset): r.asDict() for r in rule_match_counts(spark, odd_dir).collect() if r.matches > 0}
    assert counts == want


def test_services_start_and_resume(spark, odd_dir, scratch):
    from tickertape.streaming import services
    from tickertape.sources import tables
    topic = jobs.stored_topic(spark, odd_dir, "quote_messages", "data")
    run = scratch
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        q = services.start_ingest_audit(spark, topic, f"{run}/audit", f"{run}/ck_audit")
        q.processAllAvailable()
        q.stop()
        f = services.start_close_feed(spark, topic, f"{run}/feed", f"{run}/ck_feed")
        f.processAllAvailable()
        f.stop()
    assert spark.read.parquet(f"{run}/audit").count() == tables.quote_messages(spark, odd_dir).count()
    # A new feed subscription starts at the latest data of the topic folder (all files present).
    assert spark.read.parquet(f"{run}/feed").count() == \
        spark.read.parquet(f"{run}/audit").where("parsed").count()


def test_latest_quote_and_feed_match_python(spark, odd_dir):
    from tickertape.operators.messages import decode_quotes
    from tickertape.sources import tables
    decoded = decode_quotes(tables.quote_messages(spark, odd_dir), with_parsed=True).collect()
    best = {}
    for r in decoded:
        if r.name is None or r.date is None:
            continue
        key = (r.date, r.src_partition, r.src_offset)
        if r.name not in best or key > best[r.name][0]:
            best[r.name] = (key, r.close)
    got = {r.name: ((r.date, r.q_partition, r.q_offset), r.close)
           for r in jobs.latest_quote_per_symbol(spark, odd_dir).collect()}
    assert got == best
    feed = jobs.live_close_feed(spark, odd_dir)
    assert feed.count() == sum(1 for r in decoded if r.parsed)


def test_archiver_batches_are_idempotent(spark, odd_dir, scratch):
    from tickertape.plans.ingest import archive_projection
    from tickertape.sources import tables
    raw = tables.quote_messages(spark, odd_dir)
    write = jobs.archive_writer(f"{scratch}/archive", f"{scratch}/rejects", None)
    write(raw, 0)
    write(raw, 0)   # a replay of the same batch overwrites it
    write(raw, 1)   # the same messages again in a later batch add nothing
    stored = spark.read.parquet(f"{scratch}/archive")
    ok = archive_projection(spark, odd_dir).where("status = 'ok'")
    assert stored.count() == ok.count()
    assert stored.select("src_partition", "src_offset").distinct().count() == ok.count()
    rejected = spark.read.parquet(f"{scratch}/rejects")
    assert rejected.count() == archive_projection(spark, odd_dir).where("status != 'ok'").count()


def test_late_messages_are_those_the_join_drops(spark, scratch):
    # The first two deliveries move the watermark to 9 January, so q3 and r3 come too late in the last.
    deliveries = [([("q1", _quote("A", 8, 100))], [("r1", _rule(8, 1))]),
                  ([("q2", _quote("A", 10, 100))], [("r2", _rule(10, 2))]),
                  ([("q3", _quote("A", 7, 100)), ("q4", _quote("A", 9, 100, hour=6)), ("q5", _quote("A", None, 100))],
                   [("r3", _rule(8, 3)), ("r4", _rule(11, 4))])]
    topics = []
    for i, (quotes, rules) in enumerate(deliveries):
        _write_step(spark, f"{scratch}/quotes{i}", quotes)
        _write_step(spark, f"{scratch}/rules{i}", rules)
        topics.append((Topic("data", folder=f"{scratch}/quotes{i}"), Topic("config", folder=f"{scratch}/rules{i}")))
    passed = jobs.admitted_messages(spark, topics).collect()
    for quotes, rules in topics:
        matches = jobs.alert_matches(jobs.quote_stream(read_stream(spark, quotes)),
                                     jobs.rule_stream(read_stream(spark, rules)))
        jobs._file_sink(matches, f"{scratch}/matches", f"{scratch}/checkpoint")
    pairs = spark.read.parquet(f"{scratch}/matches").collect()
    assert {x.src_offset for x in passed if x.side == "quote"} == {x.q_offset for x in pairs} == {1, 2, 4, 5}
    assert {x.src_offset for x in passed if x.side == "rule"} == {x.r_offset for x in pairs} == {1, 2, 4}


def test_late_quotes_of_the_backlog(spark, odd_dir):
    quotes = jobs.quote_watermark(spark, odd_dir)
    late = jobs.late_quote_drops(spark, odd_dir)
    assert quotes.count() == quotes.select("src_partition", "src_offset").distinct().count()
    assert late.columns == quotes.drop("late").columns
    assert late.where("date is null").count() == 0
    assert 0 < late.count() < quotes.count()


def test_archive_resumes_with_the_backlog(spark, odd_dir):
    from tickertape.operators.archive import archive_projection
    from tickertape.sources import tables
    first = tables.quote_messages(spark, odd_dir)
    backlog = tables.read_table(spark, odd_dir, "quote_backlog")
    new = backlog.join(first.select("partition", "offset"), ["partition", "offset"], "left_anti")
    want = {(1, *r) for r in archive_projection(first).where("status = 'ok'").drop("status").collect()}
    want |= {(2, *r) for r in archive_projection(new).where("status = 'ok'").drop("status").collect()}
    got = jobs.archive_resume(spark, odd_dir)
    rows = [(r.run, *[v for c, v in r.asDict().items() if c != "run"]) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want and {r[0] for r in rows} == {1, 2}


def _topic_of_files(spark, folder, table, offsets, value):
    """Made-up messages of one partition, one file for each of ``offsets``."""
    for offset in offsets:
        spark.createDataFrame([(None, value(offset).encode(), "made-up", 0, offset, dt.datetime(2024, 1, 1), 0)], SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_jobs_resume_over_topics_of_several_files(spark, scratch, monkeypatch):
    quote = '{{"name": "A", "date": "2024-01-02T00:00:00Z", "close": {}}}'.format
    rule = '{{"name": "A", "priceConfig": {}, "timestampConfig": "2024-01-02T00:00:00Z"}}'.format
    _topic_of_files(spark, scratch, "quote_messages", [1, 2, 3], quote)
    _topic_of_files(spark, scratch, "quote_backlog", [3, 4, 5], quote)
    _topic_of_files(spark, scratch, "rule_messages", [1, 2], rule)
    _topic_of_files(spark, scratch, "rule_backlog", [4], rule)
    monkeypatch.setattr(jobs, "ARCHIVE_BATCH", 1)  # a micro-batch for each file
    stored = jobs.archive_resume(spark, scratch).collect()
    assert sorted((r.src_offset, r.run) for r in stored) == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2)]
    assert {r.run for r in jobs.alert_resume(spark, scratch).collect()} == {1, 2}


def test_archiver_takes_small_files_together(spark, scratch):
    _topic_of_files(spark, scratch, "quote_messages", range(4), '{{"name": "A", "close": {}}}'.format)
    spark.createDataFrame([], ARCHIVE_SCHEMA).write.parquet(f"{scratch}/stock_archive.parquet")
    rows = jobs.quote_archive_ingest(spark, scratch)
    assert rows.count() == 4
    assert len({file.split("/batch_id=")[1][0] for file in rows.inputFiles()}) == 1


def test_archiver_skips_what_the_archive_holds(spark, odd_dir, scratch):
    from tickertape.operators.archive import archive_projection
    from tickertape.sources import tables
    raw = tables.quote_messages(spark, odd_dir)
    ok = archive_projection(raw).where("status = 'ok'")
    ok.where("src_offset % 2 = 0").select("src_partition", "src_offset").write.parquet(f"{scratch}/held")
    held = spark.read.parquet(f"{scratch}/held")
    jobs.archive_writer(f"{scratch}/archive", f"{scratch}/rejects", FileRanges(held))(raw, 0)
    assert spark.read.parquet(f"{scratch}/archive").count() == ok.count() - held.count() > 0


def test_seen_positions_stay_one_run_for_each_partition(spark, scratch):
    import random
    rng = random.Random(4)
    seen, done = SeenPositions(f"{scratch}/seen"), set()
    for batch_id in range(12):
        # Each batch repeats some messages and brings new ones, the odd batches out of order.
        start = 40 * (batch_id ^ 1)
        rows = [(p, at) for p in (0, 1) for at in range(start, start + 40)] + rng.sample(sorted(done), min(len(done), 30))
        batch = spark.createDataFrame(rows + rows[:3], "partition int, offset long")
        for _ in range(1 + batch_id % 2):  # a batch that is run again finds the same
            new = {tuple(r) for r in seen.unseen(batch, batch_id).collect()}
            assert new == set(rows) - done
            seen.record(batch, batch_id)
        done |= new
    assert {tuple(r) for r in seen.runs.read(spark).collect()} == {(0, 0, 479), (1, 0, 479)}
    # A look-up opens the version of the batch before, and no other file.
    assert all("batch_id=11/" in file for file in seen.runs.read(spark, 12).inputFiles())


def test_stored_files_are_opened_by_their_offsets(spark, scratch):
    spark.range(1000).selectExpr("cast(id % 2 as int) src_partition", "id src_offset").repartitionByRange(10, "src_offset") \
        .write.parquet(f"{scratch}/stored")
    ranges = FileRanges(spark.read.parquet(f"{scratch}/stored"))
    found = ranges.stored_positions(spark, 350, 360)
    assert found.count() == 11 and len(found.inputFiles()) <= 2 and ranges.stored_positions(spark, 1000, 2000) is None


def test_a_rule_counts_once_however_late(spark, scratch):
    # Made-up rules. The third is delivered for the first time weeks behind the second, the first one again.
    rules = [("A", 10.0, "2024-01-02T00:00:00.000Z"), ("A", 12.0, "2024-03-02T00:00:00.000Z"), ("A", 9.0, "2024-01-03T00:00:00.000Z")]
    rows = [(b'{"name":"%s","priceConfig":%f,"timestampConfig":"%s"}' % (name.encode(), price, time.encode()), 0, at)
            for at, (name, price, time) in enumerate(rules)]
    view = Snapshots(f"{scratch}/view", "name string, priceConfig double, timestampConfig timestamp, rules long")
    write = jobs.current_threshold_writer(view)
    for batch_id, batch in enumerate([rows[:2], [rows[0], rows[2]], [rows[2]]]):
        for _ in range(2):
            write(spark.createDataFrame(batch, "value binary, partition int, offset long"), batch_id)
    assert [(r.name, r.priceConfig, r.rules) for r in view.read(spark).collect()] == [("A", 12.0, 3)]


def test_topic_sources_expose_every_delivery(spark, odd_dir):
    from collections import Counter
    from tickertape.sources import tables
    for job, table in ((jobs.quote_stream_source, tables.quote_messages), (jobs.rule_stream_source, tables.rule_messages)):
        want = Counter((r.topic, r.partition, r.offset, r.timestamp, r.value and bytes(r.value).decode("utf-8", "replace"))
                       for r in table(spark, odd_dir).collect())
        assert Counter(tuple(r) for r in job(spark, odd_dir).collect()) == want


def test_stream_against_stored_rules_equals_the_batch_join(spark, odd_dir):
    from tickertape.plans.alerts import threshold_join
    stream = jobs.stream_static_threshold_join(spark, odd_dir)
    batch = threshold_join(spark, odd_dir)
    assert stream.distinct().count() == batch.count() and stream.exceptAll(stream.distinct()).join(
        batch, ["q_partition", "q_offset", "r_partition", "r_offset"], "left_anti").count() == 0
    assert stream.distinct().exceptAll(batch).count() == 0


def test_quotes_of_one_file_are_matched_by_several_tasks(spark, scratch):
    stamp = dt.datetime(2024, 1, 1)
    made_up = lambda offset, text: (None, text.encode(), "made-up", 0, offset, stamp, 0)
    quotes = [made_up(i, f'{{"name": "A", "date": "2024-01-02T00:00:00Z", "close": {i}}}') for i in range(200)]
    rules = [made_up(i, f'{{"name": "A", "priceConfig": {i}, "timestampConfig": "2024-01-02T00:00:00Z"}}') for i in (50, 150)]
    for table, rows in (("quote_messages", quotes), ("rule_messages", rules)):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/{table}.parquet")
    matches = jobs.stream_static_threshold_join(spark, scratch)
    assert sorted((r.q_offset, r.r_offset) for r in matches.collect()) == sorted(
        (q, r) for r in (50, 150) for q in range(r, 200))
    assert len(matches.inputFiles()) >= spark.sparkContext.defaultParallelism
