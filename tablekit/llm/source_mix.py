"""Mixing sources to target weights by copying or leaving out whole documents.

Each source gets a target number of words. Its documents then need, on average, the
same number of copies, rarely a whole one. Dependent rounding settles the fraction:
two documents pass words between each other, at random but without changing their
sum or any document's chance, until one of them is at a whole number of copies; the
other goes on. So a source meets its target almost exactly, not just on average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.shared import settled
from tablekit.sources.tables import read_input

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)  # of the sources in order of their names, repeating
GROUP = 256  # documents that one step of the reduction rounds together


def word_count(text: Column) -> Column:
    """Words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Words to take from each source, from ``source, source_size`` (a row per source).

    All targets add up to ``share`` of all words and follow the weights, which go to the
    sources by code point, null last, in turn. No target exceeds ``most`` times its
    source; what it would have more goes to the others by weight. ``target`` is then the
    lesser of that limit and ``weight * level``, and the level is found by taking sources
    in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")  # these windows hold a row per source
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    weighed = sizes.select("source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
                           .alias("weight"), (F.col("source_size") * most).alias("limit"))
    order = [F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source")]
    earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    # The level if all earlier sources are at their limit; the first source that stays below its own sets it.
    levels = weighed.withColumn("level", left / heavy)
    below = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(*order, F.col("level").alias("level")))
    level = F.min(below).over(everything)["level"]
    return levels.withColumn("found", level).select(
        "source", "source_size",
        F.when(F.col("found").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("weight") * F.col("found")))
        .alias("target"))


def _chance(*keys: Column) -> Column:
    """A number from 0 up to 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _settle(one: Column, two: Column, seed: int) -> Column:
    """Pass words between two units until one has a whole number of copies.

    Returns that one as ``done`` and the other as ``open``. A unit has ``key``, ``words``
    (of one copy) and ``part``, its chance of a further copy.
    """
    up = F.least((1 - one["part"]) * one["words"], two["part"] * two["words"])  # words to the first
    down = F.least(one["part"] * one["words"], (1 - two["part"]) * two["words"])  # words to the second
    to_first = _chance(F.lit(seed), one["key"], two["key"]) * (up + down) < down
    moved = F.when(to_first, up).otherwise(-down)
    ones = one["part"] + moved / one["words"]
    twos = two["part"] - moved / two["words"]
    first_done = F.when(to_first, (1 - one["part"]) * one["words"] <= two["part"] * two["words"]) \
        .otherwise(one["part"] * one["words"] <= (1 - two["part"]) * two["words"])

    def unit(u: Column, part: Column) -> Column:
        return F.struct(u["words"].alias("words"), u["key"].alias("key"), part.alias("part"))

    return F.when(first_done, F.struct(unit(one, F.round(ones)).alias("done"), unit(two, twos).alias("open"))) \
        .otherwise(F.struct(unit(two, F.round(twos)).alias("done"), unit(one, ones).alias("open")))


def rounded(units: DataFrame, seed: int = 0, group: int = GROUP) -> DataFrame:
    """Round ``part`` (between 0 and 1) of each unit to 0 or 1 so that, for each
    ``source``, the sum of ``words * part`` stays within one unit of what it was.

    ``units`` has ``source, key, words, part`` with unique keys and positive words.
    Groups of about ``group`` units are rounded side by side; the one unit that each
    leaves open meets those of other groups in the next round, so the number of rounds
    is the logarithm of the units. Returns ``key, part``.
    """
    units, settled_units, level = units.select("source", "words", "key", "part"), [], 0
    while True:
        per_source = units.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / group).alias("groups"))
        grouped = (units.alias("u").join(per_source.alias("s"), F.col("u.source").eqNullSafe(F.col("s.source")))
                   .select("u.*", F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "key"), "groups").alias("group"))
                   .groupBy("source", "group")
                   .agg(F.sort_array(F.collect_list(F.struct("words", "key", "part")), asc=False).alias("units")))
        first = F.struct(F.element_at("units", 1).alias("open"), F.slice("units", 1, 0).alias("done"))

        def step(state: Column, unit: Column) -> Column:
            pair = _settle(state["open"], unit, seed)
            return F.struct(pair["open"].alias("open"), F.array_append(state["done"], pair["done"]).alias("done"))

        units = settled(grouped.select("source", F.aggregate(F.slice("units", F.lit(2), F.size("units")), first, step)
                                       .alias("state")))
        settled_units.append(units.select(F.explode("state.done").alias("u")).select("u.key", "u.part"))
        still_open = units.select("source", "state.open.*")
        if units.groupBy("source").count().where("count > 1").isEmpty():
            # One unit per source is left; it goes to the nearer side.
            settled_units.append(still_open.select("key", F.round("part").alias("part")))
            break
        units, level = still_open, level + 1
    result = settled_units[0]
    for more in settled_units[1:]:
        result = result.unionByName(more)
    return result


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: Sequence[float] = WEIGHTS,
        seed: int = 0) -> DataFrame:
    """All columns of ``docs`` with ``size`` (words), ``source_size``, ``target`` (words to
    take from the source) and ``copies``, the whole number of times the mix takes the row.

    ``copies`` is at most ``most``, rounded up. Equal inputs give equal copies. Rows that
    agree in ``doc_id``, ``source`` and text share one decision. Rows without words take
    no part in the rounding and get the whole part of their source's copies.
    """
    added = ("size", "source_size", "target", "copies")
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added],
                       word_count(F.col("text")).alias("size"),
                       F.xxhash64(*[x for c in ("doc_id", "source", "text") for x in (F.col(c).isNull(), F.col(c))]).alias("_key"))
    slim = settled(rows.groupBy("source", "_key").agg(F.max("size").alias("size"), F.sum("size").alias("words")))
    targets = settled(source_targets(slim.groupBy("source").agg(F.sum("words").alias("source_size")), share, most, weights))
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    planned = (slim.alias("u").join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
               .select("u.*", "source_size", "target", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("part")))
    units = planned.where("words > 0 and part > 0").select("source", F.col("_key").alias("key"),
                                                            F.col("words").cast("double").alias("words"), "part")
    further = rounded(units, seed)
    decided = (planned.join(further.select(F.col("key").alias("_key"), F.col("part").alias("more")), "_key", "left")
               .select(F.col("source").alias("_source"), F.col("_key").alias("_decided"), "source_size", "target",
                       (F.col("whole") + F.coalesce("more", F.lit(0))).cast("long").alias("copies")))
    same = (F.col("_key") == F.col("_decided")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(decided, same).drop("_key", "_decided", "_source")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_input(spark, root, "documents", ["doc_id", "source", "text"])
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
