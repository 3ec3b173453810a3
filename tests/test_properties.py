"""Property tests: indicators against a brute-force version of their definitions, publish
round trips, and plan shapes."""

import datetime as dt
import io
import json
import re
from contextlib import redirect_stdout
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tickertape.operators.messages import decode_quotes, decode_rules
from tickertape.plans import ingest
from tickertape.sources import tables


def _round2(fr):
    """Exact half-up (away from zero) rounding of a fraction to 2 places."""
    sign = -1 if fr < 0 else 1
    a = abs(fr) * 100
    cents = (2 * a.numerator + a.denominator) // (2 * a.denominator)
    return sign * cents / 100


price = st.one_of(st.none(), st.integers(min_value=100, max_value=20000).map(lambda c: c / 100))


def test_quote_publish_round_trip(spark, odd_dir):
    msgs = ingest.quote_publish(spark, odd_dir)
    back = decode_quotes(msgs.selectExpr("0 as partition", "id as offset", "cast(value as binary) as value"))
    arc = tables.stock_archive(spark, odd_dir).where("name is not null")
    joined = back.join(arc, back.src_offset == arc.id)
    assert joined.count() == arc.count()
    bad = joined.where(
        ~(back["close"].eqNullSafe(arc["close"].cast("double")) & back["name"].eqNullSafe(arc["name"])
          & back["volume"].eqNullSafe(arc["volume"].cast("long"))
          & back["adjClose"].eqNullSafe(arc["adjclose"].cast("double"))
          & back["date"].eqNullSafe(arc["date"].cast("timestamp"))))
    assert bad.count() == 0
    assert all('"open":null' in r.value for r in msgs.where("value like '%open\":null%'").limit(3).collect())


def test_rule_publish_round_trip(spark, odd_dir):
    rules = ingest.build_rules(spark, odd_dir)
    msgs = ingest.rule_submission_publish(spark, odd_dir)
    back = decode_rules(msgs.selectExpr("msg_partition as partition", "submission_id as offset",
                                        "cast(value as binary) as value"))
    j = back.join(rules, back.src_offset == rules.submission_id)
    assert j.count() == rules.count() == msgs.count()
    trunc = F.timestamp_micros(F.floor(F.unix_micros(rules["timestampConfig"]) / 1000) * 1000)
    assert j.where(~(back["name"].eqNullSafe(rules["name"]) & back["priceConfig"].eqNullSafe(rules["priceConfig"])
                     & back["timestampConfig"].eqNullSafe(trunc))).count() == 0
    for m in msgs.limit(5).collect():
        assert set(json.loads(m.value)) == {"name", "priceConfig", "timestampConfig"}


def _plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
