"""Hand-worked cases for each boundary rule, on small rows built here.

All posts, prices and pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tickerpulse import schemas
from tickerpulse.functions import bullishness, parse_created_at
from tickerpulse.operators import activity, ingest, market, sentiment
from tickerpulse.sources.lists import list_entries

D = dt.date


def post(symbol, pid, created_at, cls, user=None):
    return (symbol, pid, created_at, None, cls, user, None)


@pytest.fixture
def aaa_posts(spark):
    rows = [
        post("aaa", 1, "Mon, 05 Jun 2017 11:59:59 -0000", "bullish"),
        post("aaa", 2, "Mon, 05 Jun 2017 12:00:00 -0000", "Bullish"),
        post("aaa", 3, "Mon, 05 Jun 2017 20:00:00 -0000", "BULLISH"),
        post("aaa", 4, "Tue, 06 Jun 2017 03:00:00 -0000", "bearish"),
        post("aaa", 5, "Tue, 06 Jun 2017 15:00:00 -0000", "Bearish"),
        post("aaa", 6, "Wed, 07 Jun 2017 15:00:00 -0000", "neutral"),
        post("aaa", 7, "Thu, 08 Jun 2017 15:00:00 -0000", None),
        post("aaa", 8, "Mon, 12 Jun 2017 15:00:00 -0000", "bearish"),
        # odd rows: an exact copy, a padded class, and times that do not parse
        post("aaa", 8, "Mon, 12 Jun 2017 15:00:00 -0000", "bearish"),
        post("aaa", 9, "Mon, 12 Jun 2017 16:00:00 -0000", " Bullish"),
        post("aaa", 10, "2017-06-12T16:00:00Z", "Bullish"),
        post("aaa", 11, "Tue, 31 Feb 2017 16:00:00 -0000", "Bullish"),
        post("aaa", 12, None, "Bearish"),
    ]
    return spark.createDataFrame(rows, schemas.STORE)


def collect(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_parse_offsets_and_bad_text(spark):
    df = spark.createDataFrame([(t,) for t in [
        "Mon, 05 Jun 2017 12:00:00 -0500", "Mon, 05 Jun 2017 12:00:00 +0000",
        "Fri, 05 Jun 2017 12:00:00 -0000", "", "2017-06-05T12:00:00Z", "Tue, 31 Feb 2017 12:00:00 -0000",
    ]], "s string")
    got = [r[0] for r in df.select(parse_created_at("s")).collect()]
    assert got[0] == dt.datetime(2017, 6, 5, 17, 0)
    assert got[1] == dt.datetime(2017, 6, 5, 12, 0)
    assert got[2] == dt.datetime(2017, 6, 5, 12, 0)  # weekday not checked
    assert got[3:] == [None, None, None]


def test_session_counts_index_and_rolling(aaa_posts):
    counts = sentiment.daily_counts(aaa_posts)
    assert collect(counts, "day") == [
        ("aaa", D(2017, 6, 4), 1, 0), ("aaa", D(2017, 6, 5), 2, 1),
        ("aaa", D(2017, 6, 6), 0, 1), ("aaa", D(2017, 6, 12), 0, 1)]
    cal = sentiment.daily_counts(aaa_posts, cutoff_hour=0)
    assert collect(cal, "day") == [
        ("aaa", D(2017, 6, 5), 3, 0), ("aaa", D(2017, 6, 6), 0, 2), ("aaa", D(2017, 6, 12), 0, 1)]
    roll = sentiment.rolling_sentiment(counts, (1, 3))
    got = [(r.day, round(r.sentiment_1d, 6), None if r.sentiment_3d is None else round(r.sentiment_3d, 6))
           for r in roll.orderBy("day").collect()]
    assert got == [(D(2017, 6, 4), 0.693147, None), (D(2017, 6, 5), 0.405465, None),
                   (D(2017, 6, 6), -0.693147, 0.287682), (D(2017, 6, 12), -0.693147, -0.287682)]


def test_index_laws(spark):
    df = spark.createDataFrame([(3, 5), (5, 3), (4, 4)], "b long, r long")
    v = [r[0] for r in df.select(bullishness("b", "r")).collect()]
    assert v[0] == pytest.approx(-v[1])
    assert v[2] == 0.0


def test_daily_volume_fills_empty_days(aaa_posts):
    vol = activity.daily_volume(aaa_posts)
    assert [r.n for r in vol.orderBy("day").collect()] == [3, 2, 1, 1, 0, 0, 0, 2]


@pytest.fixture
def aaa_prices(spark):
    rows = [("AAA", D(2017, 6, 5), 10.0, 11.0), ("AAA", D(2017, 6, 6), 12.0, 9.0),
            ("AAA", D(2017, 6, 7), 10.0, 15.0), ("AAA", D(2017, 6, 8), 16.0, 12.0),
            ("AAA", D(2017, 6, 9), 8.0, 20.0), ("AAA", D(2017, 6, 12), 20.0, 25.0)]
    return spark.createDataFrame([(s, d, o, None, None, c, 100) for s, d, o, c in rows], schemas.PRICES)


def test_returns_and_joins(aaa_posts, aaa_prices):
    from tickerpulse.sources.prices import daily_bars
    bars = daily_bars(aaa_prices, None, None)
    fwd = market.forward_return(bars, 2)
    assert [r.return_2d for r in fwd.orderBy("day").collect()] == [0.25, 0.2, 0.25, 2.125, None, None]
    nxt = market.next_day_return(bars).orderBy("day").collect()
    assert [r.change for r in nxt] == pytest.approx([0.1, -0.25, 0.5, -0.25, 1.5, 0.25])
    assert [r.next_change for r in nxt] == pytest.approx([-0.25, 0.5, -0.25, 1.5, 0.25, 0.25])
    counts = sentiment.daily_counts(aaa_posts)
    roll = sentiment.rolling_sentiment(counts, (1, 3, 7))
    syms = aaa_posts.select("symbol").distinct()
    svr = market.sentiment_vs_returns(bars, roll, syms, days=2).orderBy("day").collect()
    got = [None if r.sentiment_3d is None else round(r.sentiment_3d, 6) for r in svr]
    assert got == [None, 0.287682, None, None, None, -0.287682]
    tds = market.trading_day_sentiment(bars, sentiment.with_index(counts), syms).orderBy("day").collect()
    got = [None if r.sentiment is None else round(r.sentiment, 6) for r in tds]
    assert got == [0.405465, -0.693147, None, None, None, 0.0]
    assert (tds[-1].bullish, tds[-1].bearish) == (0, 1)
    outer = market.price_sentiment_outer(bars.select("symbol", "day", "open", "close", "volume"),
                                         sentiment.with_index(counts))
    assert outer.count() == 7


def test_zero_open_gives_null(spark):
    from tickerpulse.sources.prices import daily_bars
    rows = [("x", D(2017, 1, 2), 0.0, 1.0), ("x", D(2017, 1, 3), 0.0, 2.0), ("x", D(2017, 1, 4), None, 2.0)]
    bars = daily_bars(spark.createDataFrame([(s, d, o, None, None, c, 1) for s, d, o, c in rows],
                                            schemas.PRICES), None, None)
    assert [r.change for r in market.intraday_changes(bars).orderBy("day").collect()] == [None, None, None]
    assert market.forward_return(bars, 1).orderBy("day").first().return_1d is None


def timed(spark, symbol, stamps):
    rows = [(symbol, i + 1, t.strftime("%a, %d %b %Y %H:%M:%S -0000"), None, "Bullish", None, None)
            for i, t in enumerate(stamps)]
    return spark.createDataFrame(rows, schemas.STORE)


GAP_CASES = {
    "g1": ([dt.datetime(2017, 6, 1, 12), dt.datetime(2017, 6, 4, 11, 59, 59)], 1, dt.datetime(2017, 6, 1, 12), 2),
    "g2": ([dt.datetime(2017, 6, 1, 12), dt.datetime(2017, 6, 4, 12)], 2, dt.datetime(2017, 6, 1, 12), 2),
    "g3": ([dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 2), dt.datetime(2017, 4, 13), dt.datetime(2017, 4, 14)],
           3, dt.datetime(2017, 4, 13), None),
    "g4": ([dt.datetime(2017, 1, 2), dt.datetime(2017, 4, 12)], 2, dt.datetime(2017, 1, 2), 2),
    "g5": ([dt.datetime(2017, 6, 1)], None, None, None),
    "g6": ([dt.datetime(2017, 6, 10), dt.datetime(2017, 6, 1)], 1, dt.datetime(2017, 6, 10), None),
}


def test_thresholds(spark):
    posts = spark.createDataFrame(
        [("a", i, None, None, None, None, None) for i in range(100)]
        + [("b", i, None, None, None, None, None) for i in range(101)], schemas.STORE)
    users = spark.createDataFrame([("u50", i) for i in range(50)] + [("u51", i) for i in range(51)]
                                  + [("u51", 0)], schemas.USER_MESSAGES)
    counts = activity.user_counts(users)
    assert [r.username for r in activity.active_users(counts).collect()] == ["u51"]
    ranking = activity.activity_ranking(activity.symbol_counts(posts), counts).orderBy("kind", "rank")
    assert [tuple(r) for r in ranking.collect()] == [
        ("symbol", "b", 101, 1), ("user", "u50", 50, 1), ("user", "u51", 51, 2)]


def test_list_normalisation(spark):
    lines = spark.createDataFrame([("l", 1, "AAA"), ("l", 2, " aaa "), ("l", 3, ""), ("l", 4, "\tbbb\r"),
                                   ("l", 5, "   ")], schemas.NAME_LISTS)
    assert sorted(r.symbol for r in list_entries(lines, "l").collect()) == ["aaa", "bbb"]


PAGE_CASES = [
    ('<div data-id="7"></div><p data-id="8"><a class="watchers-top">\n20,001\n</a>', "7", 20001, True),
    ("<div data-id='9'><a href=\"/w\" class=\"x watchers-top\">\n 20,000 \n<b>w</b></a>", "9", 20000, False),
    ('<!-- <i data-id="1"> --><i data-id=2><a class="watchers-top">30,000</a>', "2", None, False),
    ('<i data-id=""><i data-id="3"><a class="watchers-top">\n20k\n</a>', None, None, False),
    ('<a class="watchers-topx">\n50,000\n</a>', None, None, False),
    ('<script>var s = "<a data-id=5>";</script><a class="watchers-top">\n1\n</a>', None, 1, False),
    (None, None, None, False),
]


def response(spark, rows):
    """Landed responses built from (symbol, response_id, [(id, tagged)]) triples."""
    import json
    out = []
    for k, (symbol, rid, items) in enumerate(rows):
        msgs = [{"id": pid, "body": "b", "created_at": f"Mon, 05 Jun 2017 {10 + j:02d}:00:00 -0000",
                 "user": {"id": 1, "username": "u"},
                 "sentiment": {"class": "Bullish"} if tagged else None}
                for j, (pid, tagged) in enumerate(items)]
        out.append((rid, symbol, dt.datetime(2017, 6, 22, 0, 0, k), json.dumps({"messages": msgs})))
    return spark.createDataFrame(out, schemas.RESPONSES)


INGEST_CASES = [
    ([], [(9, True), (8, False)], [9], [9], 8),
    ([5], [(9, True), (8, False), (7, True), (5, True), (4, True)], [7, 9], [4, 7, 9], "resume"),
    ([], [(9, True), (9, True), (7, True)], [9], [7, 9], "resume"),
    ([8], [(9, True), (8, False), (7, True)], [7, 9], [7, 9], 7),
    ([5], [], [], [], None),
]


def test_replay_second_landing_adds_nothing(spark):
    store = spark.createDataFrame([], schemas.STORE)
    page = [(30, True), (29, False), (28, True)]
    responses = response(spark, [("s", 1, page), ("s", 2, page), ("s", 3, [(31, True), (30, True), (27, True)])])
    got = sorted(tuple(r) for r in ingest.replay_until_seen(responses, store).collect())
    assert got == [("s", 28, 1, 2), ("s", 30, 1, 0), ("s", 31, 3, 0)]


def test_invalid_payloads(spark):
    from tickerpulse.sources.responses import invalid_responses
    rows = [(1, "s", dt.datetime(2017, 1, 1), '{"messages":[{"id":1'),
            (2, "s", dt.datetime(2017, 1, 1), '{"response":{"status":429},"errors":[{"message":"x"}]}'),
            (3, "s", dt.datetime(2017, 1, 1), '{"messages":[]}')]
    df = spark.createDataFrame(rows, schemas.RESPONSES)
    got = {r.response_id: r.reason for r in invalid_responses(df).collect()}
    assert got == {1: "invalid_json", 2: "no_messages"}


def test_plain_text_ticker_list(spark, scratch_dir):
    from tickerpulse.sources.lists import list_symbols, read_text_list
    path = f"{scratch_dir}/list.txt"
    with open(path, "w") as fh:
        fh.write("NVDA\n  tsla \n\n\tAmd\r\nnvda\n   \n")
    got = sorted(r.symbol for r in list_symbols(read_text_list(spark, path, "mine"), "mine").collect())
    assert got == ["amd", "nvda", "tsla"]
