"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source has a target number of words. Within a source longer texts are wanted
more: the copies expected of a document grow with its length, up to a limit. Their
whole part is taken for certain; the fraction is the document's own chance of one copy
more. These copies are a sample drawn in the order of random odds divided by the odds of
inclusion, cut where the words meet what is left of the target. The cut is found from
word counts per slice of that order, so a source with a third of all rows is never
sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rubrica.llm.storage import written
from rubrica.llm.words import count_spaced_words

SLICE_BITS = 12
DRAW_BITS = 52
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
LENGTH_POWER = 0.25  # a text of 16 times the bytes is expected twice as often; 0 treats all alike


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Share all words among the sources by weight; one row per source.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null last,
    weigh ``weights``, repeating. No target exceeds ``most_copies`` times the
    source's size; what a full source cannot take goes to the others by weight.
    Returns source, source_size and target. The windows here see one row per source.
    """
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                                  F.lit(len(weights))) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .select("source", "source_size", weight.alias("weight"),
                       (F.col("source_size") * most_copies).cast("double").alias("room")))
    # A source fills up when the words per unit of weight reach room / weight. In that order, the
    # first source that still has room at the level left by those before it fixes the level for all;
    # levels worked out for later sources are lower.
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room") / F.col("weight") * (1 + 1e-12), F.col("level")))
                        .over(everything))
            .select("source", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target")))


def draw(*keys: Column | str, seed: int = 42) -> Column:
    """A repeatable random number per row, 0 to 2**52 - 1. Rows with equal keys share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - DRAW_BITS)


def length_class(text: Column) -> Column:
    """Binary digits of the text's size in bytes; texts of one class are expected equally often."""
    return F.length(F.bin(F.coalesce(F.octet_length(text), F.lit(0)).cast("long")))


def expected_copies(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
                    length_power: float = LENGTH_POWER) -> DataFrame:
    """How many copies of a document its source's target asks for, by source and length class.

    ``sizes`` has ``source``, ``class`` and ``size``. Copies are in proportion to
    2 ** (class * length_power), but at most ``most_copies``, and their words add up to the
    target. Returns source, class, source_size, target, ``copies`` (whole part) and
    ``chance`` (fraction). A source without words gets no copies. One row per class, at
    most 32 for a source.
    """
    classes = (sizes.groupBy("source", "class").agg(F.sum("size").cast("double").alias("words")).alias("c")
               .join(source_targets(sizes, weights, most_copies).alias("t"), F.expr("c.source <=> t.source"))
               .select("t.*", "class", "words", F.pow(F.lit(2.0), F.col("class") * F.lit(length_power)).alias("wanted")))
    # The most wanted classes reach the limit first. Taking each class in turn as the first one below it,
    # the rate is the largest one that keeps that class below.
    whole = Window.partitionBy("source").orderBy(F.desc("class"))
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    after = whole.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = F.try_divide(F.col("target") - most_copies * F.coalesce(F.sum("words").over(before), F.lit(0.0)),
                        F.sum(F.col("words") * F.col("wanted")).over(after))
    classes = classes.withColumn("rate", rate).withColumn(
        "rate", F.max(F.when(F.col("rate") * F.col("wanted") <= most_copies * (1 + 1e-9), F.col("rate")))
        .over(Window.partitionBy("source")))
    expected = F.least(F.lit(float(most_copies)), F.coalesce(F.col("rate") * F.col("wanted"), F.lit(0.0)))
    copies = F.floor(expected + 1e-9)
    return classes.select("source", "class", "source_size", "target", "words", copies.alias("copies"),
                          F.greatest(expected - copies, F.lit(0.0)).alias("chance"))


def pareto_rank(draw: Column, chance: Column) -> Column:
    """Place of a document in its source's order, 0 to 2**52: odds of its draw over its odds of inclusion.

    Odds run to infinity, so the rank is the share that has these odds.
    """
    share = (draw + 0.5) / float(1 << DRAW_BITS)
    low, high = share * (1 - chance), (1 - share) * chance
    return F.floor(low / (low + high) * float(1 << DRAW_BITS))


def with_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` (with source, class and draw) as ``d`` beside the ``plan`` of their source and class, and their rank."""
    return (documents.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.class = p.class"))
            .withColumn("rank", F.when(F.col("p.chance") > 0, pareto_rank(F.col("d.draw"), F.col("p.chance")))))


def source_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
                length_power: float = LENGTH_POWER) -> DataFrame:
    """How often the mix takes the documents of each source and length class; written.

    ``sizes`` has ``source``, ``class``, ``size`` (words) and ``draw``, one row per document.
    Adds ``cut`` to ``expected_copies``: documents whose rank is at most ``cut`` are taken
    once more. Documents with the same rank stay together. An empty table gives no rows.
    """
    plan = written(expected_copies(sizes, weights, most_copies, length_power), "mixture_classes")
    rest = plan.groupBy("source").agg(F.sum(F.col("chance") * F.col("words")).alias("rest"))

    # The slice of the order in which the running total of words passes the rest of the target.
    ranked = with_plan(sizes, plan).where("rank is not null").select(
        "d.source", "size", "rank", F.shiftright("rank", DRAW_BITS - SLICE_BITS).alias("slice"))
    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"))
              .select("source", "slice", F.coalesce(F.sum("words").over(in_order), F.lit(0)).alias("before")))
    passing = (slices.alias("a").join(rest.alias("r"), F.expr("a.source <=> r.source"))
               .where("before <= rest").groupBy("r.source", "rest").agg(F.max(F.struct("slice", "before")).alias("at")))
    passing = written(passing.select("source", "rest", "at.*"), "mixture_slices")

    # Within that slice, documents one by one.
    one_by_one = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (ranked.alias("d").join(passing.alias("s"), F.expr("d.source <=> s.source and d.slice = s.slice"))
            .groupBy("s.source", "rest", "before", "rank").agg(F.sum("size").alias("words"))
            .withColumn("total", F.col("before") + F.coalesce(F.sum("words").over(one_by_one), F.lit(0)))
            .where(F.col("total") + F.col("words") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max("rank").alias("last")))
    slice_start = F.shiftleft(F.col("slice"), DRAW_BITS - SLICE_BITS)
    return written(plan.alias("p").join(passing.alias("s"), F.expr("p.source <=> s.source"), "left")
                   .join(cuts.alias("c"), F.expr("p.source <=> c.source"), "left")
                   .select("p.*", F.coalesce("last", slice_start - 1, F.lit(-1)).alias("cut")), "mixture_plan")


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` (with source, class and draw) beside source_size, target and the number of copies the mix takes."""
    extra = F.when(F.col("rank") <= F.col("p.cut"), 1).otherwise(0)
    return with_plan(documents, plan).select("d.*", "p.source_size", "p.target", (F.col("p.copies") + extra).cast("int").alias("copies"))


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES,
        seed: int = 42, length_power: float = LENGTH_POWER) -> DataFrame:
    """The mixed corpus: ``documents`` (doc_id, text, source, ...) with rows left out or repeated.

    Keeps the columns of the input. A null text has no words; documents without
    words follow their source's draw like all others.
    """
    keys = [F.col("source"), length_class(F.col("text")).alias("class"), draw("doc_id", "text", seed=seed).alias("draw")]
    sizes = written(documents.select(*keys, count_spaced_words(F.col("text")).alias("size")), "mixture_sizes")
    taken = with_copies(documents.select(F.struct("*").alias("row"), *keys),
                        source_plan(sizes, weights, most_copies, length_power)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Job: per document, its words, its source's size and target, and the words the mix takes of it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = written(documents.select("doc_id", "source", count_spaced_words(F.col("text")).alias("size"),
                                     length_class(F.col("text")).alias("class"), draw("doc_id", "text").alias("draw")),
                    "mixture_sizes")
    return with_copies(sizes, source_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
