"""Reports on price histories and the resumed alert stream, against plain Python."""

import datetime as dt
import random

import pytest
from tickertape.plans.ingest import price_history


@pytest.fixture(scope="module")
def prices(spark):
    rng, rows = random.Random(6), [("WORK", i, price) for i, price in enumerate([10.0, 12.0, 9.0, 11.0])]
    for name, n in (("LONG", 300), ("FLAT", 20), ("ONE", 1), ("TWO", 2)):
        price = 50.0
        for i in range(n):
            price = price if name == "FLAT" else round(max(1.0, price + rng.uniform(-2, 2)), 2)
            rows.append((name, i * 2, price))
    return [(name, dt.date(2024, 1, 1) + dt.timedelta(day), price) for name, day, price in rows]


def by_name(rows):
    found = {}
    for name, date, price in sorted(rows):
        found.setdefault(name, []).append((date, price))
    return found


def test_resumed_alerts_match_new_pairs_only(spark, odd_dir):
    from tickertape.operators import alerts
    from tickertape.operators.messages import quotes_for_join, rules_for_join
    from tickertape.sources import tables
    from tickertape.streaming import jobs
    got = {(r.run, r.name): tuple(r)[2:] for r in jobs.alert_resume(spark, odd_dir).collect()}
    both = lambda kind: tables.read_table(spark, odd_dir, f"{kind}_messages").unionByName(tables.read_table(spark, odd_dir, f"{kind}_backlog"))
    on_time = lambda kind, report: {(r.src_partition, r.src_offset) for r in report(spark, odd_dir).where("not late").collect()}
    old = {kind: {(r.partition, r.offset) for r in tables.read_table(spark, odd_dir, f"{kind}_messages").collect()} for kind in ("quote", "rule")}
    on = {"quote": on_time("quote", jobs.quote_watermark), "rule": on_time("rule", jobs.rule_watermark)}
    low = lambda value: (value is not None, value)
    want = {}
    for m in alerts.threshold_join(quotes_for_join(both("quote")), rules_for_join(both("rule"))).collect():
        quote, rule = (m.q_partition, m.q_offset), (m.r_partition, m.r_offset)
        if all(key in old[kind] or key in on[kind] for kind, key in (("quote", quote), ("rule", rule))):
            run = 1 if quote in old["quote"] and rule in old["rule"] else 2
            rank = tuple(map(low, (m.date, m.timestampConfig, m.close, m.priceConfig)))
            if (run, m.name) not in want or rank > want[run, m.name][0]:
                want[run, m.name] = rank, (m.date, m.close, m.priceConfig, m.timestampConfig)
    assert {key: row[:4] for key, row in got.items()} == {key: row for key, (_, row) in want.items()}
    assert {run for run, _ in got} == {1, 2}
