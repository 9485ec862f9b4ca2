"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of the mix by weight, at most a set multiple of its
own size.  Every document of a source should then be taken ``target / size``
times on average, which is rarely a whole number.  Rounding each document on
its own would leave a source's total off by chance.  Pivotal rounding instead
pairs two fractional documents and moves words from one to the other until one
of them is taken a whole number of times; the move's direction is drawn so that
each keeps its expected share.  A pair's words never change in sum, so a
source misses its target by less than one document.

Documents are rounded in small groups, each of which leaves one fractional
document; those are grouped again, and so on up to one a source.  Groups have a
bounded size however large a source is.  Draws come from hashes of the document
keys and a seed, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0
GROUP = 64
SEED = 17


def count_words(text: Column) -> Column:
    """Words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Words that the mix should take of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code point order, null last, take the weights in turn and divide ``share``
    times all words.  A target stops at ``most`` times the source's size; the
    rest goes to the other sources by weight.  Sources fill up in the order of
    size over weight, so a running sum over them gives the level at which the
    remaining ones settle.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((place - 1) % len(weights) + 1).cast("int"))
    capped = (sizes.withColumn("_weight", weight)
              .withColumn("_most", F.col("source_size") * F.lit(float(most))))
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everyone) * F.lit(float(share))
              - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
             / F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    leveled = capped.withColumn("_level", level)
    return (leveled.withColumn("_level", F.max("_level").over(everyone))
            .select("source", "source_size",
                    F.least("_most", F.col("_weight") * F.col("_level")).alias("target")))


# Two documents r and x: `up` words can move from x to r and `down` words from r to x
# before one of them is taken a whole number of times.
_ROUND_GROUP = """
aggregate(
  slice(items, 2, size(items)),
  named_struct('open', items[0], 'done', slice(items, 1, 0)),
  (state, x) -> transform(array(named_struct(
      'r', state.open, 'done', state.done,
      'up', least((1 - state.open.part) * state.open.size, x.part * x.size),
      'down', least(state.open.part * state.open.size, (1 - x.part) * x.size))),
    s -> if(s.up + s.down <= 0 or x.draw * (s.up + s.down) < s.down,
      if((1 - s.r.part) * s.r.size <= x.part * x.size,
        named_struct('open', {x_less}, 'done', array_append(s.done, {r_one})),
        named_struct('open', {r_more}, 'done', array_append(s.done, {x_none}))),
      if(s.r.part * s.r.size <= (1 - x.part) * x.size,
        named_struct('open', {x_more}, 'done', array_append(s.done, {r_none})),
        named_struct('open', {r_less}, 'done', array_append(s.done, {x_one})))))[0])
"""


def _part(item: str, part: str) -> str:
    return (f"named_struct('key', {item}.key, 'size', {item}.size, 'part', {part}, 'draw', {item}.draw)")


_ROUND_GROUP_SQL = _ROUND_GROUP.format(
    r_one=_part("s.r", "1D"), r_none=_part("s.r", "0D"), x_one=_part("x", "1D"), x_none=_part("x", "0D"),
    r_more=_part("s.r", "s.r.part + s.up / s.r.size"), r_less=_part("s.r", "s.r.part - s.down / s.r.size"),
    x_more=_part("x", "x.part + s.down / x.size"), x_less=_part("x", "x.part - s.up / x.size"))


def _draw(seed: int, *columns: str) -> Column:
    """A number from 0 to 1 that depends on the columns and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def pivotal_rounding(parts: DataFrame, group: int = GROUP, seed: int = SEED) -> DataFrame:
    """Round each row's ``part`` (0 to 1) to 0 or 1, keeping ``size``-weighted sums per source.

    ``parts`` has ``source``, a unique ``key``, ``size`` above 0 and ``part``.
    Returns ``key`` and ``extra`` (0 or 1).
    """
    level = 0
    open_rows = parts.select("source", "key", F.col("size").cast("double").alias("size"), "part")
    done = []
    largest = parts.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    while largest > 1:
        groups = -(-largest // group)
        counts = (open_rows.groupBy(F.col("source").alias("_source"))
                  .agg(F.ceil(F.count(F.lit(1)) / group).alias("_groups")))
        grouped = (open_rows.join(counts, F.col("source").eqNullSafe(F.col("_source")))
                   .select("source", "key", "size", "part",
                           F.pmod(F.xxhash64(F.lit(seed + level), "key"), F.col("_groups")).alias("_group"),
                           _draw(seed + 1000 + level, "key").alias("draw"))
                   .groupBy("source", "_group")
                   .agg(F.sort_array(F.collect_list(F.struct("key", "size", "part", "draw"))).alias("items")))
        rounded = reliable_checkpoint(
            grouped.select("source", F.expr(_ROUND_GROUP_SQL).alias("s"))
            .select("source", F.inline(F.concat(
                F.transform("s.done", lambda x: F.struct(F.lit(False).alias("open"), x.alias("item"))),
                F.array(F.struct(F.lit(True).alias("open"), F.col("s.open").alias("item"))))))
            .select("source", "open", "item.key", "item.size", "item.part"))
        done.append(rounded.where(~F.col("open")).select("key", F.col("part").cast("long").alias("extra")))
        open_rows = rounded.where("open").select("source", "key", "size", "part")
        largest, level = (groups if groups > 1 else 1), level + 1
    last = open_rows.select("key", (_draw(seed + 2000, "key") < F.col("part")).cast("long").alias("extra"))
    for rows in done:
        last = last.unionByName(rows)
    return last


def mix_sources(documents: DataFrame, keys: tuple[str, ...] = ("doc_id",), weights: tuple[float, ...] = WEIGHTS,
                share: float = SHARE, most: float = MOST, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns ``keys``, ``source``, ``size`` (words; 0 without a text),
    ``source_size``, ``target`` (words to take of its source) and ``copies``.
    Documents without a word are taken 0 times.  Rows that repeat all ``keys``
    and the source count as one document, whose rows are all taken alike; it is
    returned once, with their words in sum.  An empty table gives an empty result.
    """
    sized = documents.select("source", *keys, count_words(F.col("text")).alias("_words"))
    rows = reliable_checkpoint(sized.groupBy("source", *keys).agg(F.sum("_words").alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share,
                             most).withColumnRenamed("source", "_source")
    wanted = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", *keys, "size", "source_size", "target",
        F.struct("source", *keys).alias("_key"),
        F.when(F.col("source_size") > 0,
               F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0).alias("_times"))
    parts = wanted.where((F.col("size") > 0) & (F.col("_times") > F.floor("_times"))).select(
        "source", F.col("_key").alias("key"), "size", (F.col("_times") - F.floor("_times")).alias("part"))
    extra = pivotal_rounding(parts, seed=seed).select(
        F.xxhash64("key").alias("_hash"), F.col("key").alias("_rounded"), "extra")
    joined = wanted.withColumn("_hash", F.xxhash64("_key")).join(extra, "_hash", "left").where(
        F.col("_rounded").isNull() | F.col("_rounded").eqNullSafe(F.col("_key")))
    copies = F.when(F.col("size") > 0, F.floor("_times") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return joined.select(*keys, "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def apply_mix(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken.

    Documents are told apart by all their columns, so rows may share an id.
    """
    named = documents.withColumn("_row", F.xxhash64(*documents.columns))
    mix = mix_sources(named, keys=("_row",), **options).where("copies > 0").select("_row", "copies")
    return (named.join(mix, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*documents.columns))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes of each one."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target",
                                         (F.col("size") * F.col("copies")).alias("taken"))
