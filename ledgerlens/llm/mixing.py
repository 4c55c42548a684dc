"""Mixing sources to target weights by repeating documents.

Words are summed per source, a repetition rate follows from each source's
target, and a document is emitted floor(rate) times plus once more when a draw
seeded by its id falls below the fraction. Plain draws leave small sources far
from their targets, as document sizes vary a lot. So the cut-off of a source is
the draw value at which the words drawn so far first reach the wanted share,
which is the fraction corrected for the luck of the draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch, with_lookup

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1 << 10


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(weights: tuple[float, ...]) -> Column:
    """The weights in turn, dealt to the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Adds each source's target: its weighted part of share x all words, at most ``most`` x its own.

    ``sizes`` has source, source_size and weight, a row per source. What a full
    source can't take goes to the others by weight, so each target is
    min(most x size, weight x level) for one common level. Sources fill up in
    order of size / weight, which gives the level without a loop.
    """
    order = Window.orderBy(F.col("_full_at"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    room = F.col("source_size") * F.lit(float(most))
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("_room").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
    return (sizes.withColumn("_room", room).withColumn("_full_at", F.col("_room") / F.col("weight"))
            .withColumn("_level", level)
            .withColumn("_place", F.row_number().over(order))
            .withColumn("_level", F.min(F.when(F.col("_level") < F.col("_full_at"), F.struct("_place", "_level"))).over(everything)["_level"])
            .withColumn("target", F.least("_room", F.coalesce(F.col("_level") * F.col("weight"), F.col("_room"))))
            .drop("_room", "_full_at", "_place", "_level"))


def _reached(binned: DataFrame, base: Column) -> DataFrame:
    """Per source the first bin in which its words pass the wanted number, and the sums before and after that bin."""
    run = F.sum("_words").over(Window.partitionBy("source").orderBy("_bin")) + base
    over = F.col("_sum") > F.col("_wanted")
    return (binned.withColumn("_sum", run).groupBy("source")
            .agg(F.first("_wanted").alias("_wanted"), F.min(F.when(over, F.col("_bin"))).alias("_at"),
                 F.max(F.when(~over, F.col("_sum"))).alias("_below"), F.min(F.when(over, F.col("_sum"))).alias("_above")))


def _cut_offs(drawn: DataFrame, sources: DataFrame, rows: int) -> DataFrame:
    """Per source the draw value below which documents get one more copy.

    Words are summed over 1024 equal bins of the draw, then over 1024 parts of
    the bin in which the wanted words are reached, so no source's documents need sorting.
    """
    place = F.col("_draw") * BINS
    coarse = (with_lookup(drawn, sources.select("source", "_wanted"), "source", rows)
              .groupBy("source", F.floor(place).cast("int").alias("_bin"))
              .agg(F.sum("size").cast("double").alias("_words"), F.first("_wanted").alias("_wanted")))
    first = _reached(coarse, F.lit(0.0)).select(
        "source", "_wanted", F.coalesce("_at", F.lit(BINS)).alias("_in"), F.coalesce("_below", F.lit(0.0)).alias("_base"))
    fine = (with_lookup(drawn, first, "source", rows).filter(F.floor(place) == F.col("_in"))
            .groupBy("source", F.floor((place - F.col("_in")) * BINS).cast("int").alias("_bin"))
            .agg(F.sum("size").cast("double").alias("_words"),
                 *[F.first(c).alias(c) for c in ("_wanted", "_base", "_in")]))
    closer_after = F.col("_above") - F.col("_wanted") < F.col("_wanted") - F.coalesce("_below", "_base")
    second = (_reached(fine, F.col("_base")).withColumnRenamed("source", "_s")
              .join(first.select("source", "_in", "_base"), F.col("source").eqNullSafe(F.col("_s")))
              .select("_s", (F.coalesce("_at", F.lit(BINS - 1)) + F.coalesce(closer_after, F.lit(True)).cast("int")).alias("_part")))
    return (first.join(second, F.col("source").eqNullSafe(F.col("_s")), "left")
            .select("source", ((F.col("_in") + F.coalesce("_part", F.lit(0)) / BINS) / BINS).alias("_cut")))


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that depends on the document's id alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(1 << 53))


def _copies(drawn: DataFrame, sources: DataFrame, rows: int) -> DataFrame:
    """Adds how often each document is taken, by its source's rate and its own draw."""
    again = F.when((F.col("_wanted") > 0) & (F.col("_draw") < F.col("_cut")), 1).otherwise(0)
    return with_lookup(drawn, sources, "source", rows).withColumn("_taken", (F.col("_times") + again).cast("int"))


def _plan(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """The documents' sizes and draws, the table of sources, and its number of rows."""
    scratch = Scratch(docs.sparkSession, "mixing")
    drawn = scratch.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("_draw")), "sizes")
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (source_targets(sizes.withColumn("weight", cyclic_weights(weights)), share, most)
               .withColumn("_times", F.floor(rate + 1e-12))
               .withColumn("_wanted", F.greatest(F.col("target") - F.col("_times") * F.col("source_size"), F.lit(0.0))))
    sources = scratch.keep(sources, "sources")
    rows = sources.count()
    cuts = _cut_offs(drawn, sources, rows).withColumnRenamed("source", "_s")
    return drawn, scratch.keep(sources.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s"), "rates"), rows


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document is taken: doc_id, size, source_size, target, copies.

    The mix has ``share`` times the words of the corpus; a source gives at most ``most`` times its own.
    ``docs`` has doc_id, source and text; other columns are ignored. A null source is a source of its own.
    Documents without words may be taken but add nothing. Rows with an equal id share one draw.
    Reruns over the same rows agree. An empty table gives an empty result.
    """
    return _copies(*_plan(docs, weights, share, most, seed)).select("doc_id", "size", "source_size", "target", F.col("_taken").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                    most: float = 2.0, seed: int = 17) -> DataFrame:
    """The rows of ``docs``, each repeated as often as ``mix_sources`` takes it."""
    _, sources, rows = _plan(docs, weights, share, most, seed)
    chosen = _copies(docs.withColumn("_draw", _draw(seed)), sources.select("source", "_times", "_wanted", "_cut"), rows)
    return (chosen.filter("_taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_taken"))))
            .select(*docs.columns))
