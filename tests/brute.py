"""Straightforward pandas versions of the jobs, used as independent expectations.

They favour plain loops and obvious code over speed and share no code with the
library, so a bug in one is unlikely to hide in the other.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd

TIME_RE = re.compile(
    r"^(?:mon|tue|wed|thu|fri|sat|sun), (\d{2}) ([a-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})$",
    re.IGNORECASE)
MONTHS = {m: i + 1 for i, m in enumerate(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"])}


def parse_time(text):
    """UTC instant (naive datetime) of a raw post time, or None."""
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    day, mon, year, hh, mm, ss, sign, oh, om = m.groups()
    if mon.lower() not in MONTHS:
        return None
    try:
        local = dt.datetime(int(year), MONTHS[mon.lower()], int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return None
    offset = dt.timedelta(hours=int(oh), minutes=int(om))
    return local - offset if sign == "+" else local + offset


def utc_date(ts, cutoff_hour=0):
    if ts is None:
        return None
    return (ts - dt.timedelta(hours=cutoff_hour)).date()


def label(cls):
    if cls is None:
        return "neither"
    low = cls.lower()
    return low if low in ("bullish", "bearish") else "neither"


def index(b, r):
    return math.log((1 + b) / (1 + r))


def strip_lower(text):
    if text is None:
        return None
    return text.strip().lower() or None


def whole_days(newer, older):
    return math.floor((newer - older).total_seconds() / 86400)


# ---------------------------------------------------------------- loading

def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def flat_messages(data_dir: str) -> pd.DataFrame:
    m = load(data_dir, "messages")
    return pd.DataFrame({
        "symbol": m["symbol"],
        "id": m["id"],
        "created_at": m["created_at"].astype(object).where(m["created_at"].notna(), None),
        "body": m["body"],
        "sentiment_class": [None if s is None else s.get("class") for s in m["sentiment"]],
        "username": [None if u is None else u.get("username") for u in m["user"]],
        "user_id": [None if u is None else u.get("id") for u in m["user"]],
    })


def distinct_posts(data_dir: str) -> pd.DataFrame:
    f = flat_messages(data_dir)
    return f.drop_duplicates(["symbol", "id"]).reset_index(drop=True)


def with_time(posts: pd.DataFrame) -> pd.DataFrame:
    out = posts.copy()
    out["ts"] = pd.Series([parse_time(t) for t in out["created_at"]], index=out.index, dtype=object)
    return out


def list_names(data_dir: str, table: str, list_name: str | None) -> list[str]:
    w = load(data_dir, table)
    if list_name is not None:
        w = w[w["list_name"] == list_name]
    return sorted({s for s in (strip_lower(x) for x in w["line"]) if s})


# ---------------------------------------------------------------- sentiment

def daily_counts(data_dir: str, cutoff_hour: int = 12) -> pd.DataFrame:
    counts: dict = {}
    for row in with_time(distinct_posts(data_dir)).itertuples():
        lab = label(row.sentiment_class)
        if row.ts is None or lab == "neither":
            continue
        key = (row.symbol, utc_date(row.ts, cutoff_hour))
        b, r = counts.get(key, (0, 0))
        counts[key] = (b + (lab == "bullish"), r + (lab == "bearish"))
    return pd.DataFrame([(s, d, b, r) for (s, d), (b, r) in counts.items()],
                        columns=["symbol", "day", "bullish", "bearish"])


def daily_sentiment(data_dir: str) -> pd.DataFrame:
    c = daily_counts(data_dir)
    c["sentiment"] = [index(b, r) for b, r in zip(c.bullish, c.bearish)]
    return c


def rolling_sentiment(data_dir: str) -> pd.DataFrame:
    c = daily_counts(data_dir).sort_values(["symbol", "day"]).reset_index(drop=True)
    out = []
    for _, g in c.groupby("symbol", sort=False):
        rows = list(g.itertuples())
        for i, row in enumerate(rows):
            rec = {"symbol": row.symbol, "day": row.day, "bullish": row.bullish, "bearish": row.bearish}
            for k in (1, 3, 7):
                if i + 1 < k:
                    rec[f"sentiment_{k}d"] = None
                else:
                    frame = rows[i - k + 1:i + 1]
                    rec[f"sentiment_{k}d"] = index(sum(x.bullish for x in frame),
                                                   sum(x.bearish for x in frame))
            out.append(rec)
    return pd.DataFrame(out)


# ---------------------------------------------------------------- activity

def daily_volume(data_dir: str, symbols=None) -> pd.DataFrame:
    p = with_time(distinct_posts(data_dir))
    p = p[p["ts"].notna()]
    if symbols is not None:
        p = p[p["symbol"].isin(symbols)]
    out = []
    for sym, g in p.groupby("symbol"):
        days = [utc_date(t) for t in g["ts"]]
        counts = pd.Series(days).value_counts().to_dict()
        d, last = min(days), max(days)
        while d <= last:
            out.append((sym, d, counts.get(d, 0)))
            d += dt.timedelta(days=1)
    return pd.DataFrame(out, columns=["symbol", "day", "n"])


def user_counts(data_dir: str) -> pd.DataFrame:
    u = load(data_dir, "user_messages").drop_duplicates(["username", "id"])
    return u.groupby("username").size().rename("n").reset_index()


def activity_ranking(data_dir: str) -> pd.DataFrame:
    s = distinct_posts(data_dir).groupby("symbol").size().rename("n").reset_index()
    s = s[s["n"] > 100].rename(columns={"symbol": "name"})
    u = user_counts(data_dir).rename(columns={"username": "name"})
    out = []
    for kind, df in (("symbol", s), ("user", u)):
        rows = sorted(zip(df["n"], df["name"]), key=lambda t: (t[0], t[1].encode("utf-8")))
        out += [(kind, name, n, i + 1) for i, (n, name) in enumerate(rows)]
    return pd.DataFrame(out, columns=["kind", "name", "n", "rank"])


# ---------------------------------------------------------------- gaps

def id_walk(data_dir: str):
    """Per symbol: timed distinct posts as (id, ts), sorted by id descending."""
    p = with_time(distinct_posts(data_dir))
    p = p[p["ts"].notna()]
    walks = {sym: sorted(zip(g["id"], g["ts"]), reverse=True) for sym, g in p.groupby("symbol")}
    return walks, sorted(distinct_posts(data_dir)["symbol"].unique())


def resume_cursor(data_dir: str, threshold: int = 3) -> pd.DataFrame:
    walks, symbols = id_walk(data_dir)
    out = []
    for sym in symbols:
        w = walks.get(sym, [])
        cursor = None
        if len(w) >= 2:
            cursor = w[-1][0]
            for (i1, t1), (_, t2) in zip(w, w[1:]):
                if whole_days(t1, t2) >= threshold:
                    cursor = i1
                    break
        out.append((sym, cursor))
    return pd.DataFrame(out, columns=["symbol", "cursor"])


def coverage_start(data_dir: str, threshold: int = 101) -> pd.DataFrame:
    walks, symbols = id_walk(data_dir)
    out = []
    for sym in symbols:
        w = walks.get(sym, [])
        start = end = None
        if w:
            end = w[0][1]
        if len(w) >= 2:
            start = w[-1][1]
            for (_, t1), (_, t2) in zip(w, w[1:]):
                if whole_days(t1, t2) >= threshold:
                    start = t1
                    break
        out.append((sym, start, end))
    return pd.DataFrame(out, columns=["symbol", "start_ts", "end_ts"])


def first_pair_gap(data_dir: str) -> pd.DataFrame:
    walks, symbols = id_walk(data_dir)
    out = []
    for sym in symbols:
        w = walks.get(sym, [])
        found = None
        for k in range(0, len(w) - 1, 2):
            if whole_days(w[k][1], w[k + 1][1]) >= 2:
                found = w[k][0]
                break
        out.append((sym, found))
    return pd.DataFrame(out, columns=["symbol", "odd_id"])


def elapsed_days(data_dir: str) -> pd.DataFrame:
    walks, _ = id_walk(data_dir)
    out = []
    for sym, w in walks.items():
        for (i1, t1), (i2, t2) in zip(w, w[1:]):
            out.append((sym, i1, i2, whole_days(t1, t2)))
    return pd.DataFrame(out, columns=["symbol", "id", "prev_id", "gap_days"])


# ---------------------------------------------------------------- market

def bars(data_dir: str, start=dt.date(2015, 6, 1), end=dt.date(2017, 6, 21)) -> pd.DataFrame:
    p = load(data_dir, "prices").copy()
    p["symbol"] = [strip_lower(s) for s in p["symbol"]]
    p = p[p["symbol"].notna()]
    if start is not None:
        p = p[(p["day"] >= start) & (p["day"] <= end)]
    return p.drop_duplicates(["symbol", "day"]).sort_values(["symbol", "day"]).reset_index(drop=True)


def ret(buy, sell):
    if buy is None or sell is None or pd.isna(buy) or pd.isna(sell) or buy == 0:
        return None
    return (sell - buy) / buy


def forward_return(data_dir: str, n: int = 7) -> pd.DataFrame:
    out = []
    for sym, g in bars(data_dir).groupby("symbol"):
        rows = list(g.itertuples())
        for i, r in enumerate(rows):
            val = None
            if i + n < len(rows):
                val = ret(rows[i + 1].open, rows[i + n].close)
            out.append((sym, r.day, r.open, r.close, val))
    return pd.DataFrame(out, columns=["symbol", "day", "open", "close", f"return_{n}d"])


def sentiment_vs_returns(data_dir: str) -> pd.DataFrame:
    f = forward_return(data_dir)
    stored = set(distinct_posts(data_dir)["symbol"])
    f = f[f["symbol"].isin(stored)]
    r = rolling_sentiment(data_dir)[["symbol", "day", "sentiment_3d", "sentiment_7d"]]
    m = f.merge(r, on=["symbol", "day"], how="left")
    return m[["symbol", "day", "return_7d", "sentiment_3d", "sentiment_7d"]]


def price_sentiment_outer(data_dir: str) -> pd.DataFrame:
    cov = coverage_start(data_dir)
    b = bars(data_dir, None, None)
    parts = []
    for row in cov.itertuples():
        if row.start_ts is None or row.end_ts is None or pd.isna(row.start_ts) or pd.isna(row.end_ts):
            continue
        g = b[(b["symbol"] == row.symbol) & (b["day"] >= utc_date(row.start_ts))
              & (b["day"] <= utc_date(row.end_ts))]
        parts.append(g[["symbol", "day", "open", "close", "volume"]])
    covered = pd.concat(parts) if parts else pd.DataFrame(columns=["symbol", "day", "open", "close", "volume"])
    return covered.merge(daily_sentiment(data_dir), on=["symbol", "day"], how="outer")


# ---------------------------------------------------------------- responses

def flat_responses(data_dir: str) -> pd.DataFrame:
    r = load(data_dir, "responses")
    out = []
    for row in r.itertuples():
        try:
            doc = json.loads(row.payload)
        except ValueError:
            continue
        msgs = doc.get("messages") if isinstance(doc, dict) else None
        if not isinstance(msgs, list):
            continue
        for pos, post in enumerate(msgs):
            sent = post.get("sentiment")
            cls = sent.get("class") if isinstance(sent, dict) else None
            user = post.get("user") or {}
            out.append((row.response_id, row.symbol, row.fetched_at, pos, post.get("id"),
                        post.get("created_at"), post.get("body"), cls, user.get("username"),
                        user.get("id")))
    return pd.DataFrame(out, columns=["response_id", "symbol", "fetched_at", "pos", "id", "created_at",
                                      "body", "sentiment_class", "username", "user_id"])


def ingest_responses(data_dir: str) -> pd.DataFrame:
    f = flat_responses(data_dir)
    f = f[f["sentiment_class"].notna()]
    f = f.sort_values(["fetched_at", "response_id", "pos"]).drop_duplicates(["symbol", "id"])
    stored = set(zip(flat_messages(data_dir)["symbol"], flat_messages(data_dir)["id"]))
    keep = [(s, i) not in stored for s, i in zip(f["symbol"], f["id"])]
    f = f[keep].copy()
    f["ts"] = [parse_time(t) for t in f["created_at"]]
    return f[["symbol", "id", "created_at", "body", "sentiment_class", "username", "ts"]]


def walk(posts, known):
    """Posts added by one until-seen walk over a page; posts are (pos, id, tagged)."""
    seen_here: set = set()
    added = []
    stopped = False
    for pos, pid, tagged in posts:
        if tagged:
            if pid in known or pid in seen_here:
                stopped = True
                break
            added.append((pos, pid))
            seen_here.add(pid)
    return added, stopped


def pages_by_symbol(data_dir: str):
    f = flat_responses(data_dir)
    r = load(data_dir, "responses")
    valid_ids = set(f["response_id"])
    for row in r.itertuples():
        try:
            doc = json.loads(row.payload)
            if isinstance(doc, dict) and isinstance(doc.get("messages"), list):
                valid_ids.add(row.response_id)
        except ValueError:
            pass
    r = r[r["response_id"].isin(valid_ids)].sort_values(["fetched_at", "response_id"])
    pages = {}
    for row in r.itertuples():
        g = f[f["response_id"] == row.response_id].sort_values("pos")
        elems = [(p, i, c is not None) for p, i, c in zip(g["pos"], g["id"], g["sentiment_class"])]
        pages.setdefault(row.symbol, []).append((row.response_id, elems, g))
    return pages


def scrape_replay(data_dir: str) -> pd.DataFrame:
    stored = flat_messages(data_dir)
    out = []
    for sym, pages in pages_by_symbol(data_dir).items():
        known = set(stored.loc[stored["symbol"] == sym, "id"])
        for step, (_, elems, _) in enumerate(pages, start=1):
            added, _ = walk(elems, known)
            for pos, pid in added:
                out.append((sym, pid, step, pos))
                known.add(pid)
    return pd.DataFrame(out, columns=["symbol", "id", "step", "pos"])


def ingest_batch(data_dir: str) -> pd.DataFrame:
    stored = flat_messages(data_dir)
    out = []
    for sym, pages in pages_by_symbol(data_dir).items():
        known = set(stored.loc[stored["symbol"] == sym, "id"])
        _, elems, g = pages[-1]
        added, _ = walk(elems, known)
        for pos, pid in added:
            row = g[g["pos"] == pos].iloc[0]
            out.append((sym, pid, pos, row["created_at"], row["sentiment_class"]))
    return pd.DataFrame(out, columns=["symbol", "id", "pos", "created_at", "sentiment_class"])


def next_cursor(data_dir: str) -> pd.DataFrame:
    stored = flat_messages(data_dir)
    pages = pages_by_symbol(data_dir)
    out = []
    for sym in sorted(set(load(data_dir, "responses")["symbol"])):
        if sym not in pages:
            out.append((sym, None))
            continue
        known = set(stored.loc[stored["symbol"] == sym, "id"])
        _, elems, g = pages[sym][-1]
        added, stopped = walk(elems, known)
        if not elems:
            out.append((sym, None))
        elif stopped:
            hist = stored[stored["symbol"] == sym][["id", "created_at"]]
            extra = g[g["pos"].isin([p for p, _ in added])][["id", "created_at"]]
            both = pd.concat([hist, extra]).drop_duplicates("id")
            timed = sorted(((i, parse_time(t)) for i, t in zip(both["id"], both["created_at"])
                            if parse_time(t) is not None), reverse=True)
            cursor = None
            if len(timed) >= 2:
                cursor = timed[-1][0]
                for (i1, t1), (_, t2) in zip(timed, timed[1:]):
                    if whole_days(t1, t2) >= 3:
                        cursor = i1
                        break
            out.append((sym, cursor))
        else:
            out.append((sym, elems[-1][1]))
    return pd.DataFrame(out, columns=["symbol", "cursor"])


# ---------------------------------------------------------------- pages


class _PageReader(HTMLParser):
    """The first data-id of any element, and the text that opens the first watchers-top link."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.stream_id, self.seen_id, self.text, self.reading = None, False, None, False

    def handle_starttag(self, tag, attrs):
        self.reading = False
        names = dict(reversed(attrs))
        if "data-id" in names and not self.seen_id:
            self.seen_id, self.stream_id = True, names["data-id"] or None
        if tag == "a" and self.text is None and "watchers-top" in (names.get("class") or "").split():
            self.text, self.reading = "", True

    def handle_endtag(self, tag):
        self.reading = False

    def handle_data(self, data):
        if self.reading:
            self.text += data


def page_facts(data_dir: str) -> pd.DataFrame:
    out = []
    for row in load(data_dir, "symbol_pages").itertuples():
        page, watchers = _PageReader(), None
        page.feed(row.html or "")
        page.close()
        pieces = (page.text or "").split("\n")
        if len(pieces) >= 2 and re.fullmatch(r"[0-9]+", pieces[1].replace(",", "").strip(" ")):
            watchers = int(pieces[1].replace(",", ""))
        out.append((row.symbol, row.fetched_at, page.stream_id, watchers))
    return pd.DataFrame(out, columns=["symbol", "fetched_at", "stream_id", "watchers"])


def as_float(x):
    return None if x is None or (isinstance(x, float) and np.isnan(x)) else float(x)
