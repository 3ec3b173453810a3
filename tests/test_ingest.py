"""Archive projection and maintenance, CSV parsing and threshold submissions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from tickertape.operators import archive as arc
from tickertape.operators import rules
from tickertape.operators.messages import decode_quotes
from tickertape.sources import tables
from tickertape.sources.topics import Topic, read_batch, write_batch


def _messages(spark, texts, offsets=None):
    offsets = offsets or list(range(len(texts)))
    rows = [Row(key=None, value=(t.encode() if t is not None else None), topic="data", partition=0,
                offset=o, timestamp=dt.datetime(2024, 1, 1), timestampType=0) for t, o in zip(texts, offsets)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")


def test_archive_projection_cases(spark):
    # Made-up quote messages around the archive's type limits.
    texts = ['{"name":"A","close":1.2345675}', '{"name":"A","close":9999.999999}',
             '{"name":"A","close":9999.9999995}', '{"name":"A","close":10000}',
             '{"name":"A","volume":3000000000}', '{"name":"QRST","close":41.5,"date":"2019-03-04"}',
             '{oops', '{"name":"A","close":-5.5,"date":"2024-01-02T23:30:00-02:00"}',
             '{"name":"A","close":1.5}']
    msgs = _messages(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 7])
    out = {r.src_offset: r for r in arc.archive_projection(msgs).collect()}
    assert len(out) == 8
    assert out[0].status == "ok" and out[0].close == Decimal("1.234568")
    assert out[1].status == "ok" and out[1].close == Decimal("9999.999999")
    assert out[2].status == "out_of_range" and out[2].close is None
    assert out[3].status == "out_of_range"
    assert out[4].status == "out_of_range" and out[4].volume is None
    assert out[5].status == "ok" and out[5].date == dt.date(2019, 3, 4) and out[5].open is None
    assert out[6].status == "malformed" and out[6].name is None
    assert out[7].status == "ok"


def test_archive_rejects_once_per_message(spark, odd_dir):
    msgs = tables.quote_messages(spark, odd_dir)
    rej = arc.archive_rejects(msgs).collect()
    keys = [(r.src_partition, r.src_offset) for r in rej]
    assert len(keys) == len(set(keys))
    summary = {(r.src_partition, r.status): r.messages for r in arc.archive_reject_summary(msgs).collect()}
    assert sum(v for (p, s), v in summary.items() if s != "ok") == len(rej)
    assert sum(summary.values()) == msgs.select("partition", "offset").distinct().count()


def test_archive_dedup_laws(spark, odd_dir):
    a = tables.stock_archive(spark, odd_dir)
    once = arc.archive_dedup(a)
    pos = [(r.src_partition, r.src_offset) for r in once.collect() if r.src_partition is not None and r.src_offset is not None]
    assert len(pos) == len(set(pos))
    assert sorted(r.id for r in arc.archive_dedup(once).collect()) == sorted(r.id for r in once.collect())
    rows = a.collect()
    first = {}
    for r in rows:
        if r.src_partition is not None and r.src_offset is not None:
            k = (r.src_partition, r.src_offset)
            first[k] = min(first.get(k, r.id), r.id)
    want = {r.id for r in rows if r.src_partition is None or r.src_offset is None} | set(first.values())
    assert {r.id for r in once.collect()} == want


def test_daily_bars_equal_python(spark, odd_dir):
    rows = [r for r in tables.stock_archive(spark, odd_dir).collect() if r.name is not None and r.date is not None]
    kept = {}
    for r in rows:
        k = (r.src_partition, r.src_offset) if r.src_partition is not None and r.src_offset is not None else ("id", r.id)
        if k not in kept or r.id < kept[k].id:
            kept[k] = r
    bars = {}
    for r in kept.values():
        bars.setdefault((r.name, r.date), []).append(r)
    got = {(b.name, b.date): b for b in arc.archive_daily_bars(tables.stock_archive(spark, odd_dir)).collect()}
    assert set(got) == set(bars)
    for k, rs in bars.items():
        rs = sorted(rs, key=lambda x: x.id)
        g = got[k]

        def nn(col):
            return [getattr(x, col) for x in rs if getattr(x, col) is not None]
        assert g.open == (nn("open")[0] if nn("open") else None)
        assert g.close == (nn("close")[-1] if nn("close") else None)
        assert g.adjclose == (nn("adjclose")[-1] if nn("adjclose") else None)
        assert g.high == (max(nn("high")) if nn("high") else None)
        assert g.low == (min(nn("low")) if nn("low") else None)
        assert g.volume == (sum(nn("volume")) if nn("volume") else None)
        assert g.quotes == len(rs)


def test_submissions(spark):
    # Made-up page submissions, one per acceptance rule.
    bodies = ["150.5", "0", "NaN", "abc", " 12 ", "1e3", "-5", '"42"', "[1]", "12,5", "", None, "Infinity",
              "1e400", "012", "\n7\t"]
    t = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    subs = spark.createDataFrame([(i, "A" if i != 3 else None, b, t) for i, b in enumerate(bodies)],
                                 "submission_id long, name string, body string, received_at timestamp")
    ok = {r.submission_id: r.priceConfig for r in rules.build_rules(subs).collect()}
    assert ok == {0: 150.5, 1: 0.0, 4: 12.0, 5: 1000.0, 6: -5.0, 15: 7.0}
    rej = {r.submission_id: r.reason for r in rules.submission_rejects(subs).collect()}
    assert rej[3] == "no_name" and rej[11] == "no_body" and rej[13] == "not_finite"
    assert all(rej[i] == "not_a_number" for i in (2, 7, 8, 9, 10, 12, 14))
    msgs = rules.rule_messages_from_submissions(subs).collect()
    assert all(m.topic == "config" and m.msg_partition == 0 for m in msgs)
    assert '"timestampConfig":"2024-01-01T10:00:00.123Z"' in msgs[0].value


def test_csv_files_publish_to_topic_folder(spark, scratch):
    import os
    from tickertape.plans.ingest import write_csv_file_publish
    from tickertape.sources.topics import Topic, read_batch
    # A made-up daily-bar file with one bad line.
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    with open(os.path.join(folder, "QRST_00.csv"), "w", encoding="utf-8") as fh:
        fh.write("date,open,high,low,close,adjClose,volume\n2023-01-02,1,2,0.5,1.5,1.4,100\n2023-01-03,x,2,0.5,1.5,1.4,100\n")
    topic = Topic("data", folder=os.path.join(scratch, "topic"), partitions=3)
    write_csv_file_publish(spark, folder, topic, os.path.join(scratch, "rejected"))
    msgs = read_batch(spark, topic).collect()
    assert len(msgs) == 1 and msgs[0].key == b"QRST" and msgs[0].topic == "data"
    back = decode_quotes(read_batch(spark, topic)).collect()[0]
    assert back.name == "QRST" and back.close == 1.5 and back.volume == 100
    assert spark.read.parquet(os.path.join(scratch, "rejected")).first().reason == "number"


def test_offsets_run_on_without_gaps(spark, scratch):
    topic = Topic("data", folder=f"{scratch}/topic", partitions=3)
    rows = [(f"T{i % 7}", f"made-up message {i:03}") for i in range(200)]
    for i in range(2):
        write_batch(spark.createDataFrame(rows[100 * i:100 * i + 100], "key string, value string").repartition(4, "value"), topic)
    stored = read_batch(spark, topic).selectExpr("partition", "offset", "cast(value as string) value").collect()
    assert sorted(r.value for r in stored) == [value for _, value in rows]
    for partition in {r.partition for r in stored}:
        own = sorted((r.offset, r.value) for r in stored if r.partition == partition)
        assert [offset for offset, _ in own] == list(range(len(own)))
        first = sum(value < "made-up message 100" for _, value in own)
        assert all(value < "made-up message 100" for _, value in own[:first])


def test_one_file_is_numbered_by_several_tasks(spark, scratch):
    import os
    from tickertape.sources.csv_files import read_csv_lines
    os.makedirs(f"{scratch}/incoming")
    files = {"LONG_1.csv": [f"made-up line {i}\r" * (i % 5 > 0) for i in range(3000)], "TINY_2.csv": ["one", "", "three"]}
    for name, lines in files.items():
        with open(f"{scratch}/incoming/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = read_csv_lines(spark, f"{scratch}/incoming")
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines.collect()}
        tasks = spark.read.text(f"{scratch}/incoming").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 5 and got == {(name, i): line for name, lines in files.items() for i, line in enumerate(lines, 1)}


def _daily(rows, order, close=lambda r: float(r.close)):
    """Per ticker and date, the close of the last row in ``order`` among rows that have all three."""
    out = {}
    for r in sorted((r for r in rows if None not in (r.name, r.date, r.close)), key=order):
        day = r.date.date() if isinstance(r.date, dt.datetime) else r.date
        out[r.name, day] = close(r)
    return out


def _last_closes(rows):
    return {(r.name, r.date): r.close for r in sorted(rows, key=lambda r: (r.file_name, r.line_no))}
