"""Secret scans: patterns of known kinds, and Markov models for random strings.

Three patterns find assigned credentials, access key ids and long hexadecimal
strings.  Other secrets look like nothing but noise, so two character Markov
models are trained on labelled strings, one on secrets and one on ordinary
identifiers.  Texts hold few labelled secrets, mostly of one alphabet, so random
strings of the usual alphabets are added, and time stamps and numbered names to
the ordinary ones.  Every group counts by its shares, so the models don't drift
with the size of the table.  A long token whose characters follow each other as in a random
string, by the mean log-likelihood ratio of the two models, is a secret too.

Everything runs as SQL expressions.  Positions count code points; ends are
exclusive.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.
ASSIGN = (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
          r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = (("assign", ASSIGN, 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]{32,}", 0, 32))

# Strings that the Markov models judge: long, of one word, and with a digit.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
RANDOM = "random"
ORDINARY = r"(?<![^\s.,;:])(?:[A-Za-z_-]{8,}+(?![0-9+/=])|[A-Za-z0-9+/_=-]{8,19}(?![A-Za-z0-9+/_=-]))"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
LEAST_RATIO = 0.7

_LOWER, _UPPER, _DIGITS = ALPHABET[:26], ALPHABET[26:52], ALPHABET[52:62]
RANDOM_ALPHABETS = (ALPHABET[:62], ALPHABET[:64], ALPHABET[:62] + "_-", _UPPER + "234567", _LOWER + "234567",
                    _UPPER + _DIGITS, _LOWER + _DIGITS, "abcdef" + _DIGITS, "ABCDEF" + _DIGITS)
FULL_WEIGHT = 2000  # pairs of characters from which a group of a table's strings weighs half
SMOOTHING = 1e-3  # share of all pairs that is added to those after each character


def find_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """All leftmost, non-overlapping matches as an array of (start, kind, end, value).

    Matches whose ``group`` is shorter than ``least`` are dropped.  The parts
    between matches come from splitting the text at them, so running sums of
    lengths give the positions.  A text without a match costs one search.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else values
    gaps = F.split(text, pattern, -1)
    steps = F.transform(F.arrays_zip(gaps.alias("gap"), values.alias("value"), counted.alias("counted")),
                        lambda x: F.struct(F.length(x["gap"]).alias("gap"), x["value"].alias("value"),
                                           F.length(x["counted"]).alias("counted")))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")
    walked = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda state, x: F.struct(
            (state["at"] + x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["counted"] >= least, F.array_append(state["spans"], F.struct(
                (state["at"] + x["gap"]).alias("start"), F.lit(kind).alias("kind"),
                (state["at"] + x["gap"] + F.length(x["value"])).alias("end"), x["value"].alias("value"))))
            .otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), walked).otherwise(none)


def transitions(strings: DataFrame) -> DataFrame:
    """Pairs of neighbouring characters in ``value``, as places in the alphabet, with ``secret`` and ``numbered``."""
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring("value", i, F.lit(1)))
    return (strings.where(F.length("value") > 1)
            .select("secret", "value", F.rlike("value", F.lit("[0-9]")).alias("numbered"),
                    F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at"))
            .select("secret", "numbered", place(F.col("at")).alias("first"), place(F.col("at") + 1).alias("second")))


def numbered_names(count: int = 5000) -> list[str]:
    """Ordinary identifiers with digits: time stamps, dated paths and numbered names."""
    draw = random.Random(1)
    words = ("file image photo page part section chapter version release build report invoice order user session event "
             "backup table index data model test server node page article post news video track item draft final").split()
    stamps = ("%Y-%m-%dT%H-%M-%S-000Z", "%Y-%m-%dT%H", "%Y%m%dT%H%M%SZ", "%Y%m%d_%H%M%S", "%Y/%m/%d/", "%d-%b-%Y", "%Y-%m-%d_%H-%M-%S")
    out = []
    for _ in range(count):
        stamp = (datetime(1990, 1, 1) + timedelta(seconds=draw.randrange(1_500_000_000))).strftime(draw.choice(stamps))
        mark, number = draw.choice("-_/="), str(draw.randrange(10 ** draw.randint(1, 8)))
        names = [draw.choice((str.lower, str.lower, str.title, str.upper))(draw.choice(words)) for _ in range(draw.randint(1, 3))]
        out.append(draw.choice((stamp, mark.join([*names, stamp]), mark.join([*names, number]),
                                mark.join([names[0] + number[:3], *names[1:], number.zfill(5)]))))
    return out


def _pair_shares(counts: dict[tuple[int, int], float]) -> dict[tuple[int, int], float]:
    total = sum(counts.values())
    return {pair: n / total for pair, n in counts.items()}


def known_groups() -> dict[bool, list[dict[tuple[int, int], float]]]:
    """Shares of character pairs in random strings of each alphabet (true), and in numbered names (false)."""
    place = {c: i for i, c in enumerate(ALPHABET, 1)}
    names = Counter((place.get(a, 0), place.get(b, 0)) for name in numbered_names() for a, b in zip(name, name[1:]))
    return {True: [_pair_shares({(place[a], place[b]): 1 for a in letters for b in letters}) for letters in RANDOM_ALPHABETS],
            False: [_pair_shares(names)]}


def train(strings: DataFrame) -> list[float]:
    """Log-likelihood ratios of all pairs of characters, secret to ordinary.

    ``strings`` has ``value`` and ``secret`` (boolean) and is counted whole; at
    most four counts for each pair of the alphabet reach the driver.  Strings
    with and without digits are groups of their own beside ``known_groups``.  A
    group counts by its shares, and a small one less.
    """
    size = len(ALPHABET) + 1  # place 0: any other character
    counted: dict[tuple[bool, bool], dict[tuple[int, int], float]] = {}
    for secret, numbered, a, b, n in transitions(strings).groupBy("secret", "numbered", "first", "second").count().collect():
        counted.setdefault((bool(secret), numbered), {})[a, b] = n
    chances = {}
    for secret, known in known_groups().items():
        groups = [(1.0, shares) for shares in known]
        for (label, _), counts in counted.items():
            if label == secret:
                pairs = sum(counts.values())
                groups.append((pairs / (pairs + FULL_WEIGHT), _pair_shares(counts)))
        weight = sum(w for w, _ in groups)
        joint = [[sum(w * shares.get((a, b), 0) for w, shares in groups) / weight for b in range(size)] for a in range(size)]
        # Rare pairs fall back on how common their second character is.
        single = [(sum(row[b] for row in joint) + SMOOTHING) / (1 + SMOOTHING * size) for b in range(size)]
        chances[secret] = [(joint[a][b] + SMOOTHING * single[b]) / (sum(joint[a]) + SMOOTHING)
                           for a in range(size) for b in range(size)]
    return [math.log(s / o) for s, o in zip(chances[True], chances[False])]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs; above 0 it looks random."""
    size = len(ALPHABET) + 1
    table = F.expr(f"array({', '.join(f'{r:.6f}D' for r in ratios)})")
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
    total = F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                        lambda s, i: s + F.element_at(table, place(i) * size + place(i + 1) + 1))
    return total / (F.length(value) - 1)


def labelled_strings(documents: DataFrame) -> DataFrame:
    """Strings to train on: values that the patterns find are secrets, other long words are not.

    Ordinary identifiers are words of the same characters as tokens, from eight
    characters on, in texts where no pattern matches.  Those with digits are
    shorter than tokens, which may be secrets that no pattern finds.
    """
    known = F.concat(*[find_spans(F.col("text"), *kind) for kind in KINDS])
    secrets = (documents.where(reduce(Column.__or__, [F.rlike("text", F.lit(k[1])) for k in KINDS]))
               .select(F.explode(known).alias("span"))
               .select(F.regexp_extract("span.value", r"[A-Za-z0-9+/_.=-]+$", 0).alias("value"), F.lit(True).alias("secret")))
    ordinary = (documents.where(~reduce(Column.__or__, [F.rlike("text", F.lit(k[1])) for k in KINDS]))
                .select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("value"))
                .withColumn("secret", F.lit(False)))
    return secrets.unionByName(ordinary)


def add_secrets(documents: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO,
                column: str = "secrets") -> DataFrame:
    """``documents`` with ``column``: all spans of a text by start, then in the order of the kinds.

    A span is (start, end, kind, value).  Spans of kind ``random`` are added
    where no pattern's span overlaps; those of patterns may overlap each other.
    A null or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.concat(*[find_spans(text, *kind) for kind in KINDS])
    tokens = F.filter(find_spans(text, RANDOM, TOKEN),
                      lambda x: F.rlike(x["value"], F.lit("[0-9]")) & F.rlike(x["value"], F.lit("[A-Za-z]")))
    order = F.array(*[F.lit(k[0]) for k in KINDS], F.lit(RANDOM))
    found = documents.withColumn("_known", known).withColumn("_tokens", tokens)
    random = F.filter("_tokens", lambda t: ~F.exists("_known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
                      & (randomness(t["value"], ratios) >= least_ratio))
    ranked = F.transform(F.concat("_known", random), lambda x: F.struct(
        x["start"], F.array_position(order, x["kind"]).alias("place"), x["end"], x["kind"], x["value"]))
    return (found.withColumn(column, F.transform(F.sort_array(ranked), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"), x["value"].alias("value"))))
        .drop("_known", "_tokens"))


def redact(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    state = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, x: F.when(x["start"] >= s["at"], F.struct(
            F.concat(s["done"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark)).alias("done"),
            x["end"].alias("at"))).otherwise(
            F.struct(s["done"].alias("done"), F.greatest(s["at"], x["end"]).alias("at"))))
    whole = F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = add_secrets(documents, train(labelled_strings(documents))).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind[0]).alias(f"n_{kind[0]}") for kind in KINDS],
        F.sha2(_joined(F.filter("secrets", lambda x: x["kind"] != RANDOM)), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"))
