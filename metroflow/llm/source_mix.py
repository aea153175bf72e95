"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight. A document of the source is then due ``target / size of
the source`` copies on average: the whole part is certain, and the fraction is the chance of one copy more. A
document's own odds of it grow with its length, since long documents teach a model more about context. Who gets it is
settled by Pareto order sampling: each document draws a random number, and documents rank by their random odds over
their inclusion odds; the lowest ranks are taken until the source's remaining words are used up. A document too long
for what is left is passed over, and the ranking goes on with those that fit.

The cut is found without sorting a whole source in one place: the words of each of many narrow rank bands are summed
first, and only the band in which the cut falls is sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflow.llm.words import count_words
from metroflow.session import stored

#: Narrow rank bands per source; a band holds about this share of a source's documents.
BANDS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, most: float = 3.0) -> DataFrame:
    """One row per source with its size and target words.

    Sources in code point order, null last, take ``weights`` in turn. The targets add up to ``share`` of all words,
    but none exceeds ``most`` times its source: the excess goes to the other sources by weight until none is above.
    That level is the one at which ``sum(least(most * size, level * weight))`` meets the total, so it follows from
    running sums over the sources in the order in which they hit their ceiling."""
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ceilings = total.withColumn("weight", weight).withColumn("ceiling", most * F.col("source_size"))
    order = [F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last()]
    earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0))
    levels = ceilings.withColumn("level", left / F.sum("weight").over(later))
    below = F.col("ceiling") > F.col("level") * F.col("weight")
    # The first source that stays below its ceiling sets the level for all that do.
    level = F.min_by(F.when(below, F.col("level")), F.when(below, F.col("ceiling") / F.col("weight"))).over(everything)
    target = F.least(F.col("ceiling"), F.coalesce(level * F.col("weight"), F.col("ceiling")))
    return levels.select("source", "source_size", target.alias("target"))


def _take(ranked: DataFrame, rooms: DataFrame, over: float) -> DataFrame:
    """``ranked`` with ``taken``: the first documents of each source that fill its ``room`` words.

    The last may lie beyond the room with the share ``over`` of its words."""
    bands = ranked.groupBy("source", "band").agg(F.sum("size").alias("words")).join(rooms, F.col("source").eqNullSafe(F.col("of")))
    before = Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        bands.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .filter((F.col("before") <= F.col("room")) & (F.col("before") + F.col("words") > F.col("room")))
        .select("of", F.col("band").alias("cut"), (F.col("room") - F.col("before")).alias("left"))
    )
    cuts = stored(ranked.sparkSession, cuts, "mix_cuts")
    placed = ranked.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    running = Window.partitionBy("source").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_cut = placed.filter(F.col("band") == F.col("cut")).withColumn("taken", F.sum("size").over(running) - over * F.col("size") <= F.col("left"))
    elsewhere = placed.filter(F.col("cut").isNull() | (F.col("band") != F.col("cut"))).withColumn("taken", F.col("band") < F.coalesce(F.col("cut"), F.lit(BANDS + 1)))
    return at_cut.unionByName(elsewhere).drop("of", "cut", "left")


def mix(docs: DataFrame, id_column: str = "doc_id", seed: int = 7, **how) -> DataFrame:
    """Copies each document gets in the mix: id, source, ``size`` in words, ``source_size``, ``target``, ``copies``.

    ``docs`` needs ``text`` and ``source``; a null text has no words, a null source is a source of its own, and
    documents without words get the certain copies only. Rows that repeat an id share its random number, so they are
    taken or left by their place in the ranking. An empty table gives no rows. Reruns give equal results. ``how`` goes
    to ``source_targets``."""
    spark = docs.sparkSession
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sizes = stored(spark, docs.select(F.col(id_column).alias("id"), "source", count_words(F.col("text")).alias("size"), draw.alias("draw")), "mix_sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, **how).withColumn("whole", F.floor(rate + 1e-12)).withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    counts = sizes.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("n"))
    targets = stored(spark, targets.join(counts, F.col("source").eqNullSafe(F.col("of"))).drop("source"), "mix_targets")
    # Sources are few, one row each, and the planner knows the stored table's bytes.
    due = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    length = F.col("size") * F.col("n") / F.col("source_size")  # over the source's mean
    odds = F.col("draw") / (1 - F.col("draw")) / (F.col("chance") / (1 - F.col("chance")) * length)
    may = (F.col("chance") > 0) & (F.col("size") > 0)
    ranked = due.withColumn("rank", F.when(may, odds / (1 + odds))).withColumn("band", F.floor(F.col("rank") * BANDS).cast("int"))

    rooms = targets.select("of", F.round(F.col("chance") * F.col("source_size")).alias("room"))
    first = stored(spark, _take(ranked.filter(may), rooms, over=0.0), "mix_first")
    used = first.filter("taken").groupBy("source").agg(F.sum("size").alias("used"))
    left = rooms.join(used, F.col("source").eqNullSafe(F.col("of")), "left").select("of", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"))
    left = stored(spark, left, "mix_left")
    others = first.filter("not taken").drop("taken").join(left, F.col("source").eqNullSafe(F.col("of"))).withColumn("fits", F.col("size") <= 2 * F.col("room")).drop("of", "room")
    # The last document is taken if that brings the source nearer to its target.
    second = _take(others.filter("fits"), left, over=0.5)

    def rows(part: DataFrame, extra: Column) -> DataFrame:
        return part.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies"))

    parts = [(due.filter(~may), F.lit(0)), (first.filter("taken"), F.lit(1)), (others.filter("not fits"), F.lit(0)), (second, F.col("taken"))]
    return reduce(DataFrame.unionByName, [rows(*part) for part in parts])


def repeat_documents(docs: DataFrame, id_column: str = "doc_id", **how) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it; documents with no copy go.

    Ids must be unique; copies of a document keep its id. ``docs`` may have any further columns, but none named
    ``_mixed`` or ``_copies``."""
    copies = mix(docs, id_column, **how).select(F.col(id_column).alias("_mixed"), F.col("copies").alias("_copies")).filter("_copies > 0")
    joined = docs.join(copies, docs[id_column] == copies["_mixed"])
    return joined.withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)
