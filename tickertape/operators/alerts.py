"""The threshold alert: quotes matched against user price rules, and what the mail reports.

A rule ``(name, priceConfig)`` matches every quote of the same ticker (exact text) whose
close reaches or exceeds the threshold. The test looks at the level, not at a crossing, it
ignores the rule's price-type and condition fields, and it ignores time: a rule also
matches quotes older than itself and never expires (see :func:`rule_ttl_join` for the
time-bounded variant).

Join strategy. Rules are few next to quotes, and one ticker may carry a large share of all
quotes. The rule side is broadcast when a count proves it small, so every quote is matched
in the task that read it and a hot ticker costs no single task more than its share; above
the bound the join falls back to a shuffle join, where adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.text import or_none, render_double, render_timestamp
from tickertape.operators.indicators import TARGET_SEGMENT_ROWS, ranked_segments

# Rules at most this many rows are broadcast to every quote task (about 60 bytes each once
# projected, so the broadcast stays well below 100 MB).
BROADCAST_RULE_ROWS = 1_000_000

# Matches that a task sorts at a time when it looks for episodes (about 100 bytes each).
SORTED_MATCHES = 1_000_000

MATCH_COLUMNS = ["q_partition", "q_offset", "r_partition", "r_offset", "name", "date", "close",
                 "priceConfig", "timestampConfig"]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when counting it proves at most ``max_rows`` rows."""
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df


def threshold_join(quotes: DataFrame, rules: DataFrame, *, ttl: str | None = None,
                   broadcast_rows: int = BROADCAST_RULE_ROWS, splits: int = 1,
                   keep: list[str] | None = None) -> DataFrame:
    """Pairs of a quote and a rule of the same ticker whose threshold the close reaches.

    ``quotes`` has ``q_partition, q_offset, name, date, close`` and ``rules`` has
    ``r_partition, r_offset, name, priceConfig, timestampConfig`` (see
    :func:`tickertape.operators.messages.quotes_for_join`). With ``ttl`` (an interval such as
    ``"7 days"``) a rule only matches quotes dated from its submission to ``ttl`` after it.
    ``splits`` spreads each ticker's quotes over that many join keys and copies its rules to all
    of them, where the rules cannot be broadcast. ``keep`` names further columns of either side to return.
    """
    r = rules.select(F.col("r_partition"), F.col("r_offset"), F.col("name").alias("r_name"),
                     "priceConfig", "timestampConfig", *[c for c in keep or [] if c not in quotes.columns])
    small = not rules.isStreaming and r.count() <= broadcast_rows
    cond = (F.col("name") == F.col("r_name")) & (F.col("close") >= F.col("priceConfig"))
    if small:
        r = F.broadcast(r)
    elif splits > 1:
        r = r.withColumn("r_split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
        cond = cond & (F.pmod(F.col("q_offset"), F.lit(splits)).cast("int") == F.col("r_split"))
    if ttl is not None:
        cond = cond & F.col("date").between(
            F.col("timestampConfig"), F.col("timestampConfig") + F.expr(f"INTERVAL {ttl}"))
    return quotes.join(r, cond, "inner").select(*MATCH_COLUMNS, *(keep or []))


def rule_ttl_join(quotes: DataFrame, rules: DataFrame, ttl: str = "7 days") -> DataFrame:
    """Alert join in which a rule applies only to quotes dated within ``ttl`` after it."""
    return threshold_join(quotes, rules, ttl=ttl)


def _quote_lines(date: Column, close: Column) -> Column:
    return F.concat(F.lit("Date: "), or_none(render_timestamp(date)), F.lit("\nClose: "), or_none(render_double(close)))


def _rule_lines(price: Column, stamp: Column) -> Column:
    return F.concat(F.lit("Price Config: "), or_none(render_double(price)),
                    F.lit("\nTimestamp Config: "), or_none(render_timestamp(stamp)))


def alert_body(date: Column, close: Column, price: Column, stamp: Column) -> Column:
    """The four-line notification text of one match (no trailing line feed)."""
    return F.concat_ws("\n", _quote_lines(date, close), _rule_lines(price, stamp))


def render_alert(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """The notification text of every match of :func:`threshold_join`.

    Numbers and times are rendered once for each quote and each rule, not for each of their many pairs.
    """
    # A rule with its text takes about three times the memory of one without.
    matches = threshold_join(quotes.withColumn("quote_lines", _quote_lines(F.col("date"), F.col("close"))),
                             rules.withColumn("rule_lines", _rule_lines(F.col("priceConfig"), F.col("timestampConfig"))),
                             keep=["quote_lines", "rule_lines"], broadcast_rows=BROADCAST_RULE_ROWS // 3)
    return matches.select("q_partition", "q_offset", "r_partition", "r_offset",
                          F.concat_ws("\n", "quote_lines", "rule_lines").alias("body"))


def _newest(matches: DataFrame, keys: list[str]) -> DataFrame:
    # Greatest date, then timestampConfig, then close, then priceConfig; struct ordering puts
    # NULL below every value. A max aggregate combines map-side, so no single task ever holds
    # a whole ticker's matches.
    best = F.max(F.struct("date", "timestampConfig", "close", "priceConfig")).alias("m")
    agg = matches.groupBy(*keys).agg(best) if keys else matches.agg(best)
    agg = agg.where(F.col("m").isNotNull())
    return agg.select(*keys, "m.date", "m.close", "m.priceConfig", "m.timestampConfig",
                      alert_body(F.col("m.date"), F.col("m.close"), F.col("m.priceConfig"),
                                 F.col("m.timestampConfig")).alias("body"))


def latest_match(matches: DataFrame) -> DataFrame:
    """The single newest match of a batch (no row when there is none)."""
    return _newest(matches, [])


def newest_match_per_symbol(matches: DataFrame) -> DataFrame:
    """One notification per ticker: that ticker's newest match."""
    return _newest(matches, ["name"])


def newest_candidates(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """The matches of :func:`threshold_join` that can be a ticker's newest, without making the others.

    A quote has a match exactly when its close reaches the ticker's lowest threshold. Of those with the greatest date,
    the highest close matches all rules that the others match. So one quote of each ticker is joined to the rules.
    Repeated quotes change nothing.
    """
    lowest = rules.groupBy(F.col("name").alias("r_name")).agg(F.min("priceConfig").alias("lowest"))
    reaches = (F.col("name") == F.col("r_name")) & (F.col("close") >= F.col("lowest"))
    newest = quotes.join(broadcast_if_small(lowest, BROADCAST_RULE_ROWS), reaches).groupBy("name").agg(
        F.max(F.struct("date", "close", "q_partition", "q_offset")).alias("q"))
    return threshold_join(newest.select("name", "q.*"), rules)


def current_threshold(rules: DataFrame) -> DataFrame:
    """Per ticker, the threshold submitted last (ties to the greater threshold) and the number
    of counted rules. ``rules`` are distinct decoded rules."""
    r = rules.where(F.col("name").isNotNull() & F.col("priceConfig").isNotNull()
                    & F.col("timestampConfig").isNotNull())
    return (r.groupBy("name")
            .agg(F.max(F.struct("timestampConfig", "priceConfig")).alias("m"),
                 F.count(F.lit(1)).alias("rules"))
            .select("name", "m.priceConfig", "m.timestampConfig", "rules"))


def rule_match_counts(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: number of matching quotes and the first and last matching quote date.

    No pairs are made. Quotes are summed up per ticker and close, combining map-side. From the highest close
    down, running counts and running least and greatest dates then hold each rule's answer; quotes come before rules
    at equal prices because the test is inclusive. A ticker's distinct closes are bounded by its price ticks.
    """
    closes = quotes.groupBy("name", F.col("close").alias("price")).agg(
        F.count(F.lit(1)).alias("quotes"), F.min("date").alias("first"), F.max("date").alias("last"))
    thresholds = rules.select("name", F.col("priceConfig").alias("price"), "r_partition", "r_offset", F.lit(True).alias("is_rule"))
    from_top = (Window.partitionBy("name").orderBy(F.col("price").desc(), F.col("is_rule").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return closes.unionByName(thresholds, allowMissingColumns=True).select(
        "r_partition", "r_offset", "name", F.col("price").alias("priceConfig"), "is_rule",
        F.coalesce(F.sum("quotes").over(from_top), F.lit(0)).cast("long").alias("matches"),
        F.min("first").over(from_top).alias("first_date"), F.max("last").over(from_top).alias("last_date")) \
        .where("is_rule").drop("is_rule")


def match_fanout(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ticker: quotes, rules and the number of pairs the alert join will produce, without
    producing them.

    Closes are first counted per (ticker, close), combining map-side. That table is bounded by
    the number of prices a ticker has had, not by its quotes. A running count from the highest
    close down then gives each rule its matches; quotes come before rules at equal prices
    because the test is inclusive.
    """
    closes = (quotes.groupBy("name", F.col("close").alias("price")).agg(F.count(F.lit(1)).alias("quotes"))
              .withColumn("rules", F.lit(0)))
    thresholds = (rules.groupBy("name", F.col("priceConfig").alias("price")).agg(F.count(F.lit(1)).alias("rules"))
                  .withColumn("quotes", F.lit(0)))
    from_top = (Window.partitionBy("name").orderBy(F.col("price").desc(), "rules")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (closes.unionByName(thresholds).withColumn("reached", F.sum("quotes").over(from_top))
            .groupBy("name")
            .agg(F.sum("quotes").alias("quotes"), F.sum("rules").alias("rules"),
                 F.sum(F.col("reached") * F.col("rules")).alias("pairs"))
            .where((F.col("quotes") > 0) & (F.col("rules") > 0)))


def alert_episodes(quotes: DataFrame, rules: DataFrame, rows_at_most: int | None = None,
                   piece_rows: int = TARGET_SEGMENT_ROWS) -> DataFrame:
    """Each rule's matches as episodes: unbroken runs of quotes at or above its threshold.

    A ticker's dated quotes form one series, ordered by date, partition and offset. It is cut into days, and a ticker
    with more than ``piece_rows`` quotes also by rank, so that no task holds a whole series. While the rules are few enough
    to be broadcast, runs are found in the task that holds the piece, and no match is shuffled. Runs that meet at the border
    of two pieces are joined in a second step, on one row per run. ``rows_at_most`` is a known bound on the quotes.

    A task sorts the matches of its pieces, which are many times its quotes. So the pieces are dealt to as many tasks as the
    expected matches need, not the quotes.
    """
    dated = quotes.where(F.col("date").isNotNull())
    if rows_at_most is None:
        rows_at_most = dated.count()
    per_ticker = rules.groupBy("name").count().agg(F.avg("count")).first()[0] or 0
    tasks = int(rows_at_most * per_ticker / SORTED_MATCHES) + dated.sparkSession.sparkContext.defaultParallelism
    cut = ranked_segments(dated, ["name"], "date", target_rows=piece_rows, rows_at_most=rows_at_most)
    dated = (dated.withColumn("_seg", F.lit(0)) if cut is None else cut).withColumn("day", F.to_date("date"))
    piece = ["name", "day", "_seg"]
    dated = dated.repartition(tasks, *(piece if cut is not None else ["name", "day"]))
    # Pieces are numbered per ticker over those with quotes: days without any do not end a run.
    pieces = (dated.groupBy(*piece).agg(F.count(F.lit(1)).alias("piece_quotes"))
              .withColumn("piece_no", F.row_number().over(Window.partitionBy("name").orderBy("day", "_seg"))))
    in_piece = Window.partitionBy(*piece).orderBy("date", "q_partition", "q_offset")
    series = dated.withColumn("place", F.row_number().over(in_piece))
    matched = threshold_join(series, rules, keep=["day", "_seg", "place"])

    rule = ["r_partition", "r_offset"]
    # Within an unbroken run, a quote's place in the piece and its place among the matches grow alike.
    among_matches = Window.partitionBy(*piece, *rule).orderBy("place")
    runs = (matched.withColumn("run", F.col("place") - F.row_number().over(among_matches))
            .groupBy(*piece, *rule, "priceConfig", "run")
            .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"),
                 F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("quotes"), F.max("close").alias("peak"))
            .join(pieces, piece))
    in_series = Window.partitionBy(*rule).orderBy("piece_no", "first_place")
    goes_on = ((F.col("first_place") == 1) & (F.lag("piece_no").over(in_series) == F.col("piece_no") - 1)
               & (F.lag("last_place").over(in_series) == F.lag("piece_quotes").over(in_series)))
    starts = runs.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    return (starts.withColumn("episode", F.sum("starts").over(in_series))
            .groupBy(*rule, "episode", "name", "priceConfig")
            .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
                 F.sum("quotes").alias("quotes"), F.max("peak").alias("peak")))
