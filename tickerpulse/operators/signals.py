"""How well sentiment tells later returns: a trading rule, a grid of windows, a monthly forecast.

Windows by day hold at most one row per symbol, and monthly rows are bounded by
the calendar, so no window grows with the number of posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions import bullishness
from tickerpulse.operators.market import FORWARD_DAYS, correlation, forward_returns

GROUPS = 5
HORIZONS = (1, 2, 7)
MIN_PAIRS = 3
BELL_HOUR = 12
PROVEN_OUTCOMES = 50


def _known(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.isnan(column)


def sentiment_backtest(joined: DataFrame, groups: int = GROUPS, days: int = FORWARD_DAYS) -> DataFrame:
    """Per trading day, mean forward returns of the most bullish and most bearish symbols.

    ``joined`` is a sentiment-against-returns frame.  Of n symbols with a 7-day
    sentiment, n / ``groups`` (rounded down) are held on each side; ties go by
    symbol.  Symbols are chosen whether or not their return is known, so no
    later price affects the choice.  Days with fewer than ``groups`` symbols
    are left out; a mean is NULL when none of its returns is known.
    """
    by_day = Window.partitionBy("day")
    ranked = joined.where(F.col("sentiment_7d").isNotNull()).select(
        "day", F.when(_known(f"return_{days}d"), F.col(f"return_{days}d")).alias("ret"),
        F.row_number().over(by_day.orderBy(F.col("sentiment_7d").desc(), "symbol")).alias("place"),
        F.count(F.lit(1)).over(by_day).alias("symbols"))
    held = F.floor(F.col("symbols") / groups)
    means = ranked.where(F.col("symbols") >= groups).groupBy("day", "symbols").agg(
        F.avg(F.when(F.col("place") <= held, F.col("ret"))).alias("long_return"),
        F.avg(F.when(F.col("place") > F.col("symbols") - held, F.col("ret"))).alias("short_return"))
    return means.select("day", "symbols", held.alias("held"), "long_return", "short_return",
                        (F.col("long_return") - F.col("short_return")).alias("spread"))


def signal_grid(bars: DataFrame, rolling: DataFrame, windows: Sequence[int],
                horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """For each rolling window and return horizon, the daily rank correlation across symbols.

    ``rolling`` has a column ``sentiment_<k>d`` for each window.  Tied values
    share their mean rank.  Days with fewer than three pairs, or where one side
    is the same for all symbols, don't count.  Every combination has a row;
    without days its mean and deviation are NULL.
    """
    combinations = [(k, n) for k in dict.fromkeys(windows) for n in dict.fromkeys(horizons)]
    pairs = (forward_returns(bars, horizons).join(rolling, ["symbol", "day"])
             .select("day", F.inline(F.array(*[
                 F.struct(F.lit(k).alias("window_days"), F.lit(n).alias("horizon"),
                          F.col(f"sentiment_{k}d").alias("x"), F.col(f"return_{n}d").alias("y"))
                 for k, n in combinations])))
             .where(_known("x") & _known("y")))

    def mean_rank(column: str) -> Column:
        ordered = Window.partitionBy("window_days", "horizon", "day").orderBy(column)
        ties = F.count(F.lit(1)).over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
        return F.rank().over(ordered) + (ties - 1) / 2

    daily = (pairs.withColumns({"rank_x": mean_rank("x"), "rank_y": mean_rank("y")})
             .groupBy("window_days", "horizon", "day")
             .agg(F.count(F.lit(1)).alias("n"), correlation("rank_x", "rank_y").alias("ic"),
                  ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
             .where((F.col("n") >= MIN_PAIRS) & F.col("varies")))
    totals = daily.groupBy("window_days", "horizon").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("pairs"), F.avg("ic").alias("mean_ic"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("ic")).alias("sd_ic"))
    grid = bars.sparkSession.createDataFrame(combinations, "window_days int, horizon int")
    return grid.join(totals, ["window_days", "horizon"], "left").fillna(0, ["days", "pairs"])


def walk_forward_forecast(bars: DataFrame, rolling: DataFrame, days: int = FORWARD_DAYS) -> DataFrame:
    """Per month, a line from 7-day sentiment to the forward return, fitted on what was known before.

    A row trains all months after the one in which its return became known, and
    tests the line of its own month.  Only sums per month are needed for both,
    so the rows are read once and added up before the shuffle.
    """
    known_on = F.lead("day", days).over(Window.partitionBy("symbol").orderBy("day"))
    dated = forward_returns(bars.withColumn("known_on", known_on), [days], "known_on")
    rows = (dated.join(rolling.select("symbol", "day", F.col("sentiment_7d").alias("x")), ["symbol", "day"])
            .withColumnRenamed(f"return_{days}d", "y").where(_known("x") & _known("y")))
    roles = rows.select("x", "y", F.inline(F.array(
        F.struct(F.trunc("day", "month").alias("month"), F.lit(True).alias("test")),
        F.struct(F.trunc("known_on", "month").alias("month"), F.lit(False).alias("test")))))
    terms = {"n": F.lit(1), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"),
             "xy": F.col("x") * F.col("y"), "yy": F.col("y") * F.col("y")}
    monthly = roles.groupBy("month").agg(
        *[F.sum(F.when(F.col("test"), term)).alias(f"test_{name}") for name, term in terms.items()],
        *[F.sum(F.when(~F.col("test"), term)).alias(f"train_{name}") for name, term in terms.items()],
        F.min(F.when(~F.col("test"), F.col("x"))).alias("low"), F.max(F.when(~F.col("test"), F.col("x"))).alias("high"))

    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # one row per month
    n, x, y, xx, xy = (F.coalesce(F.sum(f"train_{name}").over(before), F.lit(0)) for name in ("n", "x", "y", "xx", "xy"))
    usable = (n >= MIN_PAIRS) & (F.min("low").over(before) < F.max("high").over(before))
    fitted = monthly.withColumns({
        "train_rows": n, "mean_y": F.when(usable, y / n),
        "slope": F.when(usable, (xy - x * y / n) / (xx - x * x / n)), "mean_x": F.when(usable, x / n),
    }).withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))

    def error(intercept: Column, slope: Column) -> Column:
        """Mean squared distance of the month's rows from a line, from their sums."""
        t = {name: F.col(f"test_{name}") for name in terms}
        return (t["yy"] - 2 * intercept * t["y"] - 2 * slope * t["xy"] + intercept * intercept * t["n"]
                + 2 * intercept * slope * t["x"] + slope * slope * t["xx"]) / t["n"]

    return fitted.where(F.col("test_n") > 0).select(
        "month", F.col("train_rows").cast("long"), F.col("test_n").alias("test_rows"), "intercept", "slope",
        error(F.col("intercept"), F.col("slope")).alias("model_error"),
        error(F.col("mean_y"), F.lit(0.0)).alias("base_error"))


def opening_sentiment(bars: DataFrame, counts: DataFrame, post_symbols: DataFrame, days: int = FORWARD_DAYS) -> DataFrame:
    """The posts known at each opening bell since the one before, beside the return of buying at that open.

    ``counts`` are daily counts whose days run from bell to bell and bear the
    date of the first; each belongs to the symbol's next trading day.  A
    symbol's first trading day has no bell before it and is left out.
    """
    by_day = Window.partitionBy("symbol").orderBy("day")
    none = F.lit(0).cast("long")
    rows = forward_returns(bars, [days]).join(post_symbols, "symbol", "left_semi").select(
        "symbol", "day", F.lit(True).alias("bell"), none.alias("bullish"), none.alias("bearish"),
        F.lag(f"return_{days}d").over(by_day).alias("ret"), F.lag("day").over(by_day).isNotNull().alias("later"))
    posts = counts.select("symbol", "day", F.lit(False).alias("bell"), "bullish", "bearish",
                          F.lit(None).cast("double").alias("ret"), F.lit(None).cast("boolean").alias("later"))
    # Walking back in time, the last bell met is the next one after the posts.
    back = Window.partitionBy("symbol").orderBy(F.col("day").desc(), "bell").rowsBetween(Window.unboundedPreceding, 0)
    bells = (rows.unionByName(posts)
             .withColumn("next", F.last(F.when(F.col("bell"), F.col("day")), ignorenulls=True).over(back))
             .groupBy("symbol", F.col("next").alias("day"))
             .agg(F.sum("bullish").alias("bullish"), F.sum("bearish").alias("bearish"), F.max("ret").alias("ret"),
                  F.max("later").alias("later")))
    return bells.where(F.col("later")).select("symbol", "day", "bullish", "bearish",
                                              bullishness("bullish", "bearish").alias("sentiment"),
                                              F.col("ret").alias(f"return_{days}d"))


def proven_author_sentiment(bars: DataFrame, calls: DataFrame, outcomes: int = PROVEN_OUTCOMES,
                            days: int = FORWARD_DAYS) -> DataFrame:
    """Daily sentiment from authors of whose earlier calls more than half came true.

    ``calls`` holds one row per bullish or bearish post, with ``symbol``, ``day``
    (session day), ``bullish`` and ``user_id``.  An author is proven on a day for
    which more than ``outcomes`` results of earlier calls were known the day
    before.  Calls are added up by author and day, so a prolific author has
    few rows, and no price or call of a later day has an effect.
    """
    known_on = F.lead("day", days).over(Window.partitionBy("symbol").orderBy("day"))
    returns = (forward_returns(bars.withColumn("known_on", known_on), [days], "known_on")
               .select("symbol", "day", "known_on", F.col(f"return_{days}d").alias("ret"))
               .where(_known("ret") & (F.col("ret") != 0)))
    daily = calls.where(F.col("user_id").isNotNull()).groupBy("user_id", "symbol", "day").agg(
        F.count_if("bullish").alias("bullish"), F.count_if(~F.col("bullish")).alias("bearish"))
    results = daily.join(returns, ["symbol", "day"]).select(
        "user_id", F.col("known_on").alias("day"), (F.col("bullish") + F.col("bearish")).alias("known"),
        F.when(F.col("ret") > 0, F.col("bullish")).otherwise(F.col("bearish")).alias("right"))
    none = F.lit(0).cast("long")
    record = (results.unionByName(daily.select("user_id", "day", none.alias("known"), none.alias("right")))
              .groupBy("user_id", "day").agg(F.sum("known").alias("known"), F.sum("right").alias("right")))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    proven = (record.select("user_id", "day", F.sum("known").over(before).alias("known"), F.sum("right").over(before).alias("right"))
              .where((F.col("known") > outcomes) & (2 * F.col("right") > F.col("known"))).select("user_id", "day"))
    return (daily.join(proven, ["user_id", "day"], "left_semi").groupBy("symbol", "day")
            .agg(F.sum("bullish").alias("bullish"), F.sum("bearish").alias("bearish"))
            .withColumn("sentiment", bullishness("bullish", "bearish")))
