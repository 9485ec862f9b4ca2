"""Every named job against a plain pandas version, on a regular and an odd data set."""

from __future__ import annotations

import datetime as dt
import math

import brute
import pandas as pd
import pytest
from compare import assert_same_rows

from tickerpulse.plans import activity, exports, ingest, market, sentiment

DATASETS = ["sf001", "odd"]


@pytest.fixture(params=DATASETS)
def data(request):
    return request.getfixturevalue(request.param)


def test_parse_created_at(spark, data):
    p = brute.with_time(brute.distinct_posts(data))[["symbol", "id", "created_at", "ts"]]
    assert_same_rows(sentiment.parse_created_at(spark, data), p, ["symbol", "id"])


def test_calendar_and_session_day(spark, data):
    p = brute.with_time(brute.distinct_posts(data))
    cal = pd.DataFrame({"symbol": p.symbol, "id": p.id, "day": [brute.utc_date(t) for t in p.ts]})
    ses = pd.DataFrame({"symbol": p.symbol, "id": p.id, "day": [brute.utc_date(t, 12) for t in p.ts]})
    assert_same_rows(sentiment.calendar_day(spark, data), cal, ["symbol", "id"])
    assert_same_rows(sentiment.session_day(spark, data), ses, ["symbol", "id"])


def test_classify_and_filter(spark, data):
    p = brute.distinct_posts(data)
    lab = pd.DataFrame({"symbol": p.symbol, "id": p.id, "label": [brute.label(c) for c in p.sentiment_class]})
    assert_same_rows(sentiment.classify_sentiment(spark, data), lab, ["symbol", "id"])
    tagged = p[p.sentiment_class.notna()][["symbol", "id", "sentiment_class"]]
    assert_same_rows(sentiment.filter_tagged(spark, data), tagged, ["symbol", "id"])


def test_daily_counts(spark, data):
    assert_same_rows(sentiment.daily_counts_session(spark, data), brute.daily_counts(data),
                     ["symbol", "day"])
    assert_same_rows(sentiment.daily_counts_calendar(spark, data), brute.daily_counts(data, 0),
                     ["symbol", "day"])


def test_daily_and_rolling_sentiment(spark, data):
    assert_same_rows(sentiment.daily_sentiment(spark, data), brute.daily_sentiment(data),
                     ["symbol", "day"])
    assert_same_rows(sentiment.rolling_sentiment(spark, data), brute.rolling_sentiment(data),
                     ["symbol", "day"])


def test_symbol_bullishness(spark, data):
    p = brute.distinct_posts(data)
    p["label"] = [brute.label(c) for c in p.sentiment_class]
    p = p[p.label != "neither"]
    g = p.groupby("symbol").label.agg(bullish=lambda s: int((s == "bullish").sum()),
                                      bearish=lambda s: int((s == "bearish").sum())).reset_index()
    g["sentiment"] = [brute.index(b, r) for b, r in zip(g.bullish, g.bearish)]
    assert_same_rows(sentiment.symbol_bullishness(spark, data), g, ["symbol"])


def test_approx_daily_posters(spark, data):
    p = brute.with_time(brute.distinct_posts(data))
    p["label"] = [brute.label(c) for c in p.sentiment_class]
    p = p[p.ts.notna() & (p.label != "neither")]
    p["day"] = [brute.utc_date(t, 12) for t in p.ts]
    exact = p.groupby(["symbol", "day"]).user_id.nunique().to_dict()
    got = sentiment.approx_daily_posters(spark, data).toPandas()
    assert len(got) == len(brute.daily_counts(data))
    for row in got.itertuples():
        want = exact.get((row.symbol, row.day), 0)
        assert abs(row.posters - want) <= max(0.1 * want, 2)


def test_volume_jobs(spark, data):
    vol = brute.daily_volume(data)
    assert_same_rows(activity.daily_volume(spark, data), vol, ["symbol", "day"])
    clipped = vol[(vol.day >= dt.date(2016, 1, 1)) & (vol.day <= dt.date(2017, 6, 1))]
    assert_same_rows(activity.clip_volume_range(spark, data), clipped, ["symbol", "day"])
    listed = brute.list_names(data, "watchlists", "top_stocks")
    assert_same_rows(activity.watchlist_daily_volume(spark, data), vol[vol.symbol.isin(listed)],
                     ["symbol", "day"])


def test_export_volume_csv_round_trip(spark, data):
    assert_same_rows(exports.export_volume_csv(spark, data), brute.daily_volume(data), ["symbol", "day"])


def test_export_sentiment_csv(spark, data):
    listed = brute.list_names(data, "watchlists", "best_stocks")
    d = brute.daily_sentiment(data)
    d = d[d.symbol.isin(listed)][["symbol", "day", "sentiment"]]
    assert_same_rows(exports.export_sentiment_csv(spark, data), d, ["symbol", "day"])


def test_approx_volume_quantiles(spark, data):
    vol = brute.daily_volume(data)
    got = activity.approx_volume_quantiles(spark, data).toPandas().set_index("symbol")
    assert set(got.index) == set(vol.symbol)
    for sym, g in vol.groupby("symbol"):
        values = sorted(g.n)
        n = len(values)
        assert got.loc[sym, "days"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_pos = math.ceil(q * n)
            allowed = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got.loc[sym, col]]
            assert any(abs(p - exact_pos) <= allowed for p in positions), (sym, col)


def test_list_jobs(spark, data):
    w = brute.load(data, "watchlists")
    rows = {(r.list_name, brute.strip_lower(r.line)) for r in w.itertuples() if brute.strip_lower(r.line)}
    exp = pd.DataFrame(sorted(rows), columns=["list_name", "symbol"])
    assert_same_rows(activity.read_watchlist(spark, data), exp, ["list_name", "symbol"])
    stored = set(brute.distinct_posts(data).symbol)
    req = brute.list_names(data, "watchlists", None)
    pres = pd.DataFrame({"symbol": req, "present": [s in stored for s in req]})
    assert_same_rows(activity.symbols_present(spark, data), pres, ["symbol"])


def test_scan_messages(spark, data):
    listed = brute.list_names(data, "watchlists", "best_stocks")
    p = brute.distinct_posts(data)
    p = p[p.symbol.isin(listed)][["symbol", "id", "created_at", "body", "sentiment_class", "username"]]
    assert_same_rows(activity.scan_messages(spark, data), p, ["symbol", "id"])


def test_bounds_and_counts(spark, data):
    p = brute.distinct_posts(data)
    b = p.groupby("symbol").id.agg(min_id="min", max_id="max").reset_index()
    assert_same_rows(activity.id_bounds(spark, data), b, ["symbol"])
    c = p.groupby("symbol").size().rename("n").reset_index()
    assert_same_rows(activity.symbol_counts(spark, data), c, ["symbol"])
    t = brute.with_time(p)
    t = t[t.ts.notna()].sort_values("id")
    tb = t.groupby("symbol").ts.agg(first_ts="first", last_ts="last").reset_index()
    tb = pd.DataFrame({"symbol": sorted(p.symbol.unique())}).merge(tb, on="symbol", how="left")
    assert_same_rows(activity.time_bounds(spark, data), tb, ["symbol"])


def test_user_jobs(spark, data):
    u = brute.user_counts(data)
    assert_same_rows(activity.user_counts(spark, data), u, ["username"])
    assert_same_rows(activity.active_users(spark, data), u[u.n > 50], ["username"])
    summ = pd.DataFrame({"users": [len(u)], "active": [int((u.n > 50).sum())]})
    assert_same_rows(activity.user_summary(spark, data), summ, ["users"])
    um = brute.load(data, "user_messages")
    um["lname"] = um.username.str.lower()
    folded = um.drop_duplicates(["lname", "id"]).groupby("lname").size()
    names = brute.list_names(data, "user_lists", "watched_users")
    lu = pd.DataFrame([(n, folded[n]) for n in names if n in folded], columns=["username", "n"])
    assert_same_rows(activity.listed_user_counts(spark, data), lu, ["username"])


def test_export_active_users(spark, data):
    u = brute.user_counts(data)
    want = sorted(u[u.n > 50].username.str.lower())
    got = sorted(exports.export_active_users(spark, data).toPandas().line)
    assert got == want


def test_activity_ranking(spark, data):
    assert_same_rows(activity.activity_ranking(spark, data), brute.activity_ranking(data), ["kind", "name"])


def test_cross_posted(spark, data):
    p = brute.flat_messages(data)[["id", "symbol"]].drop_duplicates()
    g = p.groupby("id").symbol.agg(lambda s: tuple(sorted(s, key=lambda x: x.encode()))).reset_index()
    g["n_symbols"] = g.symbol.map(len)
    g = g[g.n_symbols >= 2].rename(columns={"symbol": "symbols"})[["id", "n_symbols", "symbols"]]
    assert_same_rows(activity.cross_posted_messages(spark, data), g, ["id"])


def test_approx_distinct_authors(spark, data):
    p = brute.distinct_posts(data)
    got = activity.approx_distinct_authors(spark, data).toPandas().set_index("symbol")
    for sym, g in p.groupby("symbol"):
        assert got.loc[sym, "posts"] == len(g)
        exact = g.user_id.dropna().nunique()
        assert abs(got.loc[sym, "authors"] - exact) <= max(0.05 * exact, 2)


def test_normalize_symbol(spark, data):
    raws = set(brute.load(data, "prices").symbol) | set(brute.load(data, "watchlists").line)
    rows = [(r, brute.strip_lower(r), None if brute.strip_lower(r) is None else brute.strip_lower(r).upper())
            for r in raws]
    exp = pd.DataFrame(rows, columns=["raw", "symbol", "display"])
    assert_same_rows(activity.normalize_symbol(spark, data), exp, ["raw"])


def test_price_jobs(spark, data):
    b = brute.bars(data)
    assert_same_rows(market.scan_prices(spark, data),
                     b[["symbol", "day", "open", "high", "low", "close", "volume"]], ["symbol", "day"])
    assert_same_rows(market.project_prices(spark, data), b[["symbol", "day", "open", "close", "volume"]],
                     ["symbol", "day"])
    f = brute.forward_return(data)
    assert_same_rows(market.forward_return(spark, data), f, ["symbol", "day"])
    ch = [brute.ret(o, c) for o, c in zip(b.open, b.close)]
    intr = pd.DataFrame({"symbol": b.symbol, "day": b.day, "change": ch})
    assert_same_rows(market.intraday_return(spark, data), intr, ["symbol", "day"])
    nxt = []
    for sym, g in intr.groupby("symbol"):
        vals = list(g.change)
        nxt += vals[1:] + vals[-1:]
    intr = intr.sort_values(["symbol", "day"]).copy()
    intr["next_change"] = nxt
    assert_same_rows(market.next_day_return(spark, data), intr, ["symbol", "day"])


def test_forward_return_tail(spark, data):
    f = brute.forward_return(data).sort_values(["symbol", "day"], ascending=[True, False])
    f["k"] = f.groupby("symbol").cumcount() + 1
    f = f[f.k <= 5][["symbol", "day", "k", "open", "close", "return_7d"]]
    assert_same_rows(market.forward_return_tail(spark, data), f, ["symbol", "day"])


def test_sentiment_vs_returns(spark, data):
    assert_same_rows(market.sentiment_vs_returns(spark, data), brute.sentiment_vs_returns(data),
                     ["symbol", "day"])


def test_return_sentiment_correlation(spark, data):
    s = brute.sentiment_vs_returns(data)
    rows = []
    for sym, g in s.groupby("symbol"):
        g = g[g.sentiment_7d.notna() & g.return_7d.notna()]
        x, y = g.sentiment_7d.astype(float), g.return_7d.astype(float)
        corr = None
        if len(g) >= 3 and x.var() > 0 and y.var() > 0:
            corr = float(x.corr(y))
        rows.append((sym, len(g), corr))
    exp = pd.DataFrame(rows, columns=["symbol", "n_pairs", "corr"])
    assert_same_rows(market.return_sentiment_correlation(spark, data), exp, ["symbol"], tol=1e-7)


def test_trading_day_sentiment(spark, data):
    b = brute.bars(data)
    b = b[b.symbol.isin(set(brute.distinct_posts(data).symbol))][["symbol", "day"]]
    m = b.merge(brute.daily_sentiment(data), on=["symbol", "day"], how="left")
    last = m.groupby("symbol").day.transform("max") == m.day
    m.loc[last, "sentiment"] = 0.0
    m = m.astype({"bullish": object, "bearish": object})
    m["bullish"] = [None if pd.isna(v) else int(v) for v in m.bullish]
    m["bearish"] = [None if pd.isna(v) else int(v) for v in m.bearish]
    assert_same_rows(market.trading_day_sentiment(spark, data), m, ["symbol", "day"])


def test_merged_history(spark, data):
    outer = brute.price_sentiment_outer(data)
    for c in ("bullish", "bearish", "volume"):
        outer[c] = [None if pd.isna(v) else int(v) for v in outer[c]]
    cols = ["symbol", "day", "open", "close", "volume", "bullish", "bearish", "sentiment"]
    assert_same_rows(market.price_sentiment_outer(spark, data), outer[cols], ["symbol", "day"])
    prev = outer.sort_values(["symbol", "day"]).copy()
    prev["n"] = prev.groupby("symbol").cumcount() + 1
    prev = prev[prev.n <= 20][["symbol", "day", "n"] + cols[2:]]
    assert_same_rows(market.series_preview(spark, data), prev, ["symbol", "day"])


def test_prices_in_coverage(spark, data):
    cov = brute.coverage_start(data)
    b = brute.bars(data, None, None)
    parts = []
    for row in cov.itertuples():
        if row.start_ts is None or pd.isna(row.start_ts) or row.end_ts is None or pd.isna(row.end_ts):
            continue
        parts.append(b[(b.symbol == row.symbol) & (b.day >= brute.utc_date(row.start_ts))
                       & (b.day <= brute.utc_date(row.end_ts))])
    exp = pd.concat(parts)[["symbol", "day", "open", "close", "volume"]]
    assert_same_rows(market.prices_in_coverage(spark, data), exp, ["symbol", "day"])


def test_flatten_and_invalid_responses(spark, data):
    f = brute.flat_responses(data).drop(columns=["fetched_at"])
    assert_same_rows(ingest.flatten_responses(spark, data), f, ["response_id", "pos"])
    got = ingest.invalid_responses(spark, data).toPandas()
    valid = set(f.response_id)
    r = brute.load(data, "responses")
    empty_or_valid = set()
    for row in r.itertuples():
        try:
            doc = __import__("json").loads(row.payload)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("messages"), list):
            empty_or_valid.add(row.response_id)
    assert set(got.response_id) == set(r.response_id) - valid - empty_or_valid


def test_ingest_responses(spark, data):
    assert_same_rows(ingest.ingest_responses(spark, data), brute.ingest_responses(data), ["symbol", "id"])


def test_ingest_summary(spark, data):
    n = brute.ingest_responses(data)
    g = n.groupby("symbol").agg(new_posts=("id", "size"), min_id=("id", "min"), max_id=("id", "max"),
                                oldest_ts=("ts", lambda s: min([t for t in s if t is not None], default=None)),
                                newest_ts=("ts", lambda s: max([t for t in s if t is not None], default=None)))
    assert_same_rows(ingest.ingest_summary(spark, data), g.reset_index(), ["symbol"])


def test_poll_step_and_cursor(spark, data):
    assert_same_rows(ingest.ingest_batch(spark, data), brute.ingest_batch(data), ["symbol", "id"])
    assert_same_rows(ingest.next_cursor(spark, data), brute.next_cursor(data), ["symbol"])


def test_scrape_replay(spark, data):
    assert_same_rows(ingest.scrape_replay(spark, data), brute.scrape_replay(data), ["symbol", "id"])


def test_store_rewrites(spark, data):
    flat = brute.flat_messages(data)
    got = ingest.write_messages(spark, data).toPandas()
    assert len(got) == len(flat)
    key = ["symbol", "id", "created_at", "body", "sentiment_class", "username", "user_id"]
    def norm(df):
        return sorted(repr(tuple(None if pd.isna(v) else v for v in r))
                      for r in df[key].itertuples(index=False))

    assert norm(got) == norm(flat)
    assert_same_rows(ingest.dedupe_store(spark, data), brute.distinct_posts(data)[key], ["symbol", "id"])


def test_invalid_messages(spark, data):
    flat = brute.flat_messages(data)
    copies = flat.groupby(["symbol", "id"]).size()
    rows = []
    for r in brute.distinct_posts(data).itertuples():
        if brute.parse_time(r.created_at) is None:
            rows.append((r.symbol, r.id, "bad_time"))
        if r.sentiment_class is None:
            rows.append((r.symbol, r.id, "untagged"))
        elif r.sentiment_class.lower() not in ("bullish", "bearish"):
            rows.append((r.symbol, r.id, "unknown_class"))
        if copies[(r.symbol, r.id)] > 1:
            rows.append((r.symbol, r.id, "repeated"))
    exp = pd.DataFrame(rows, columns=["symbol", "id", "issue"])
    assert_same_rows(ingest.invalid_messages(spark, data), exp, ["symbol", "id", "issue"])


def test_price_quality(spark, data):
    p = brute.load(data, "prices").copy()
    p["symbol"] = [brute.strip_lower(s) for s in p.symbol]
    copies = p.groupby(["symbol", "day"]).size()
    rows = []
    for r in p.drop_duplicates(["symbol", "day"]).itertuples():
        k = (r.symbol, r.day)
        if copies[k] > 1:
            rows.append((*k, "repeated"))
        if pd.isna(r.open):
            rows.append((*k, "null_open"))
        if pd.isna(r.close):
            rows.append((*k, "null_close"))
        if pd.isna(r.volume):
            rows.append((*k, "null_volume"))
        if r.open == 0:
            rows.append((*k, "zero_open"))
        out = (r.high < r.low) or any(not pd.isna(v) and (v < r.low or v > r.high) for v in (r.open, r.close))
        if out:
            rows.append((*k, "out_of_range"))
    exp = pd.DataFrame(rows, columns=["symbol", "day", "issue"])
    assert_same_rows(market.price_quality(spark, data), exp, ["symbol", "day", "issue"])


def test_sentiment_surprise(spark, data):
    import statistics
    d = brute.daily_sentiment(data).sort_values(["symbol", "day"])
    rows = []
    for sym, g in d.groupby("symbol"):
        vals = list(g.sentiment)
        for i, (day, s) in enumerate(zip(g.day, vals)):
            z = None
            if i >= 20:
                prior = vals[i - 20:i]
                sd = statistics.stdev(prior)
                if sd > 0:
                    z = (s - statistics.mean(prior)) / sd
            rows.append((sym, day, s, z))
    exp = pd.DataFrame(rows, columns=["symbol", "day", "sentiment", "surprise"])
    assert_same_rows(sentiment.sentiment_surprise(spark, data), exp, ["symbol", "day"], tol=1e-7)


def test_user_hit_rate(spark, data):
    f = brute.forward_return(data)
    ret = {(s, d): r for s, d, r in zip(f.symbol, f.day, f.return_7d) if r is not None and not pd.isna(r)}
    calls: dict = {}
    for r in brute.with_time(brute.distinct_posts(data)).itertuples():
        lab = brute.label(r.sentiment_class)
        if r.ts is None or lab == "neither" or r.username is None:
            continue
        key = (r.symbol, brute.utc_date(r.ts, 12))
        if key not in ret:
            continue
        hit = (lab == "bullish" and ret[key] > 0) or (lab == "bearish" and ret[key] < 0)
        c, h = calls.get(r.username, (0, 0))
        calls[r.username] = (c + 1, h + hit)
    exp = pd.DataFrame([(u, c, h, h / c) for u, (c, h) in calls.items()],
                       columns=["username", "calls", "hits", "hit_rate"])
    assert_same_rows(market.user_hit_rate(spark, data), exp, ["username"])


def test_watchlist_sentiment_panel(spark, data):
    j = brute.sentiment_vs_returns(data)
    w = brute.load(data, "watchlists")
    entries = {(r.list_name, brute.strip_lower(r.line)) for r in w.itertuples() if brute.strip_lower(r.line)}
    rows = []
    for list_name in sorted({e[0] for e in entries}):
        syms = {s for ln, s in entries if ln == list_name}
        part = j[j.symbol.isin(syms)]
        for day, g in part.groupby("day"):
            s3 = [v for v in g.sentiment_3d if v is not None and not pd.isna(v)]
            r7 = [v for v in g.return_7d if v is not None and not pd.isna(v)]
            rows.append((list_name, day, len(g), sum(s3) / len(s3) if s3 else None,
                         sum(r7) / len(r7) if r7 else None))
    exp = pd.DataFrame(rows, columns=["list_name", "day", "symbols", "mean_sentiment_3d", "mean_return_7d"])
    assert_same_rows(market.watchlist_sentiment_panel(spark, data), exp, ["list_name", "day"], tol=1e-9)
