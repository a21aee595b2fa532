"""Mixing the documents of several sources to target weights, as a time-varying curriculum.

Every source gets a target number of words, and takes all of its documents as
often as fits into that, plus a part of them once more.  A source's weight may
change in the course of the training: its schedule is integrated to a
cumulative demand, and the demand is inverted to find when each document is
due, given the words of its source that stand before it.  Sorting by that position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.sources.storage import stored

#: Slots per doubling of a document's distance from the cut, so that running
#: totals of a large source are computed by many tasks.
SLOTS = 64
#: Steps in which a source's demand is added up along its order.
STEPS = 256


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """The target of each source of ``sized`` (columns ``_source``, ``_size``).

    Sources take ``weights`` in turn, in the order of their names (null last).
    Together they get ``share`` times all words, by weight, but none more than
    ``max_repeats`` times its own words: with sources ordered by how soon they
    reach that limit, the level at which the others share the rest follows from
    running sums.  Works on one row per source.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), F.col("_at").cast("int"))
    totals = (
        sized.groupBy("_source")
        .agg(F.sum("_size").alias("_source_size"))
        .withColumn("_at", (F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1) % len(weights) + 1)
        .select("_source", "_source_size", w.alias("_weight"), (F.col("_source_size") * max_repeats).alias("_limit"))
    )
    every = Window.partitionBy()
    soonest = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source").asc_nulls_first())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    onwards = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("_source_size").over(every) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onwards)
    return (
        totals.withColumn("_level", level)
        .withColumn("_level", F.min(F.when(F.col("_limit") > F.col("_level") * F.col("_weight"), F.struct(F.col("_limit") / F.col("_weight"), "_level"))).over(every)["_level"])
        .select("_source", "_source_size", "_weight", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), "_limit")).alias("_target"))
    )


def due_time(fraction: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """When a source whose weight goes evenly from ``start`` to ``end`` has met ``fraction`` of its demand.

    The demand met at time t is (start t + (end - start) t^2 / 2) / ((start + end) / 2);
    this is its inverse, in the form that also holds for start = end.
    """
    met = fraction * (start + end)
    return met / (start + F.sqrt(start * start + (end - start) * met))


def with_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    ramps: Sequence[tuple[float, float]] = ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5)),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with the mix as further columns, all starting with ``_``.

    ``_size`` (words of the text; null: 0), ``_source_size``, ``_target``,
    ``_taken`` (words taken, repeats counted) and ``_times`` (for each time the
    document is taken, when it is due, from 0 to 1).  ``ramps`` gives the
    weights' course: the factor at the start and at the end of the training,
    for each of ``weights``.  Documents without words are not taken.  Columns
    of ``docs`` must not have names used here.

    Which documents are taken once more is decided by a hash, but not by the
    hash alone: they are lined up by how clearly it speaks for or against them,
    times their size, and the line is cut where the target is met.  So the
    document at the cut is a short one, and the target is missed by half of it
    at most.

    Targets, cuts and running demand are one row per source, found from ids, sizes
    and sources alone, so texts are not shuffled here.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    even = lambda salt: F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(salt)), F.lit(1 << 40)) / float(1 << 40)
    sized = lambda df: df.withColumns({"_source": F.col(source_col), "_size": size})
    share_once = F.col("_target") / F.col("_source_size") - F.col("_passes")
    distance = F.when(F.col("_size") > 0, (even("take") - share_once) * F.col("_size"))
    small = stored(sized(docs.select(id_col, text_col, source_col)).select(id_col, "_source", "_size"), "mix-sizes")
    passes = F.when(F.col("_source_size") > 0, F.floor(F.col("_target") / F.col("_source_size"))).otherwise(0)
    targets = stored(source_targets(small, weights, share, max_repeats).withColumnRenamed("_source", "_of").withColumn("_passes", passes), "mix-targets")
    of_source = F.col("_source").eqNullSafe(F.col("_of"))
    cuts = stored(_cuts(small.join(targets, of_source).withColumn("_distance", distance).filter("_size > 0"), id_col), "mix-cuts")
    demand = stored(_running_demand(small.filter("_size > 0").withColumn("_place", even("order"))), "mix-demand")
    mix = stored(targets.join(cuts, F.col("_of").eqNullSafe(F.col("_cut_of")), "left").join(demand, F.col("_of").eqNullSafe(F.col("_met_of")), "left").drop("_cut_of", "_met_of"), "mix")

    ramp = lambda end: F.element_at(
        F.array(*[F.lit(float(r[end])) for r in ramps]), F.array_position(F.array(*[F.lit(float(w)) for w in weights]), F.col("_weight")).cast("int")
    )
    times = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(int(max_repeats))), lambda k: k < F.col("_count")),
        lambda k: due_time((k + F.col("_place")) / F.col("_count"), ramp(0), ramp(1)),
    )
    step = F.floor(even("order") * STEPS).cast("int")
    met = F.get("_met", step) + (even("order") * STEPS - step) * (F.get("_met", step + 1) - F.get("_met", step))
    more = F.coalesce(F.struct(distance, F.col(id_col)) <= F.col("_cut"), F.lit(False))
    return (
        sized(docs)
        .join(mix, of_source)
        .withColumns({"_count": F.when(F.col("_size") > 0, F.col("_passes") + more.cast("long")).otherwise(0), "_place": met})
        .withColumns({"_times": times, "_taken": F.col("_count") * F.col("_size")})
        .drop("_source", "_passes", "_of", "_cut", "_met", "_weight", "_count", "_place")
    )


def _cuts(placed: DataFrame, id_col: str) -> DataFrame:
    """Per source, ``_cut``: the distance and id of the last document that is taken once more."""
    slotted = placed.withColumn("_slot", F.floor(F.signum("_distance") * F.log2(1 + F.abs("_distance")) * SLOTS))
    earlier = Window.partitionBy("_cut_of").orderBy("_of_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        slotted.groupBy(F.col("_source").alias("_cut_of"), F.col("_slot").alias("_of_slot"))
        .agg(F.sum("_size").alias("_slot_size"))
        .select("_cut_of", "_of_slot", F.coalesce(F.sum("_slot_size").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("_source", "_slot").orderBy("_distance", id_col).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.col("_within") - F.col("_size") / 2
    return (
        slotted.withColumn("_within", F.sum("_size").over(within))
        .join(slots, F.col("_source").eqNullSafe(F.col("_cut_of")) & (F.col("_slot") == F.col("_of_slot")))
        .filter(middle < F.col("_target") - F.col("_passes") * F.col("_source_size"))
        .groupBy("_cut_of").agg(F.max(F.struct("_distance", id_col)).alias("_cut"))
    )


def _running_demand(placed: DataFrame) -> DataFrame:
    """Per source, ``_met``: the share of its words that stand before each of ``STEPS`` + 1 even places of its order."""
    steps = placed.groupBy(F.col("_source").alias("_met_of"), F.floor(F.col("_place") * STEPS).alias("_step")).agg(F.sum("_size").alias("_words"))
    upto = lambda i: F.aggregate(F.filter("_steps", lambda s: s["_step"] < i), F.lit(0).cast("long"), lambda n, s: n + s["_words"])
    return (
        steps.groupBy("_met_of").agg(F.collect_list(F.struct("_step", "_words")).alias("_steps"), F.sum("_words").alias("_all"))
        .select("_met_of", F.transform(F.sequence(F.lit(0), F.lit(STEPS)), lambda i: upto(i) / F.col("_all")).alias("_met"))
    )


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken, in training order.

    Options are those of :func:`with_mix`.  ``due`` is when the document is first
    needed (null: never); such documents come last.
    """
    names = ("_size", "_source_size", "_target", "_taken")
    id_col = options.get("id_col", "doc_id")
    return (
        with_mix(docs, **options)
        .select(id_col, *[F.col(n).alias(n[1:]) for n in names], F.get("_times", F.lit(0)).alias("due"))
        .orderBy(F.col("due").asc_nulls_last(), id_col)
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it."""
    columns, id_col = [F.col(f"`{c}`") for c in docs.columns], options.get("id_col", "doc_id")
    return with_mix(docs, **options).select(*columns, F.explode("_times").alias("_time")).orderBy("_time", id_col).drop("_time")
