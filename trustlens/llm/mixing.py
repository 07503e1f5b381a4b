"""Mixing sources to target weights under a time-varying curriculum.

Each source has a target in words and a schedule: how its weight changes over
training, from progress 0 to 1. A document's place in its source's stream is
the number of words before it; where the integral of the schedule, scaled to
the target, reaches that number is the document's position in training. Sorted
by position, the documents of all sources interleave as the schedules ask.

A source's stream is one or more passes over its documents, each in the order
of its own hash, so reruns agree. ``plan_mix`` counts the words of slices of
that order; with this small table, ``place`` finds each document's positions
from its own row. No document moves until the final sort by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustlens.session import materialize

#: Weight at the start and at the end of training, by a source's overall weight: large ones fade, small ones grow.
RAMPS = {5: (1.5, 0.5), 2: (1.0, 1.0), 1: (0.5, 1.5)}
#: Slices of a pass whose words are counted; inside a slice, places follow the hash.
SLICES = 256
#: Steps in which a source's last, partial pass can end.
STEPS = 1 << 16


def source_targets(docs: DataFrame, source_col: str = "source", size_col: str = "size", weights: tuple = (5, 2, 1),
                   share: float = 1.5, repeats: int = 2) -> DataFrame:
    """One row per source: ``docs``, ``source_size``, ``weight`` and ``target`` in words.

    Sources by code point, null last, take ``weights`` in turn and divide
    ``share`` times all words by weight. No target exceeds ``repeats`` times its
    source; what is over is divided among the others in the same way.
    """
    sources = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.count("*").alias("docs"), F.sum(size_col).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = repeats * F.col("source_size")
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)))
    filled = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    over = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(over), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(over), F.lit(0)))
    return weighed.withColumn("level", level).withColumn(
        "target", F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight"))).drop("level")


def ramp_schedule(targets: DataFrame, ramps: dict[int, tuple[float, float]] = RAMPS) -> DataFrame:
    """``source``, ``at`` and ``weight``: a straight line over training, chosen by each source's weight."""
    lines = F.create_map(*[x for w, ends in ramps.items() for x in (F.lit(w), F.array(*map(F.lit, ends)))])
    line = F.coalesce(lines[F.col("weight")], F.array(F.lit(1.0), F.lit(1.0)))
    return targets.select("source", F.posexplode(line).alias("at", "weight")).withColumn("at", F.col("at").cast("double"))


def _segments(schedule: DataFrame) -> DataFrame:
    """Per source, the stretches between two knots with the integral before and over each."""
    by_time = Window.partitionBy("source").orderBy("at")
    span = F.lead("at").over(by_time) - F.col("at")
    rows = schedule.withColumn("span", span).withColumn("next", F.lead("weight").over(by_time)).where("span > 0")
    rows = rows.withColumn("area", F.col("span") * (F.col("weight") + F.col("next")) / 2)
    rows = rows.withColumn("until", F.sum("area").over(by_time))
    return rows.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("at", "span", "weight", "next", "area", "until"))).alias("segments"))


def position(share: Column, segments: Column) -> Column:
    """The progress at which ``share`` of the schedule's whole integral is reached."""
    goal = share * F.element_at(segments, -1)["until"]
    segment = F.element_at(F.filter(segments, lambda s: s["until"] >= goal), 1)
    rest = goal - segment["until"] + segment["area"]
    slope = (segment["next"] - segment["weight"]) / segment["span"]
    root = segment["weight"] + F.sqrt(F.greatest(F.lit(0.0), segment["weight"] ** 2 + 2 * slope * rest))
    return segment["at"] + F.coalesce(2 * rest / F.nullif(root, F.lit(0.0)), F.lit(0.0))


def _draw(id_col: str, size_col: str, turn: int) -> Column:
    """A number in [0, 1) from a document's id and size, another one for each ``turn``."""
    return F.pmod(F.xxhash64(F.col(id_col), F.col(size_col).cast("long"), F.lit(turn)), F.lit(1 << 32)) / float(1 << 32)


def _rank(id_col: str, size_col: str) -> Column:
    """The order in which a partial pass takes documents: those over a hundredth of the source first, the largest ahead."""
    size = F.col(size_col).cast("long")
    return F.struct(F.when(100 * size > F.col("source_size"), -size).otherwise(F.lit(0).cast("long")).alias("large"),
                    F.floor(_draw(id_col, size_col, 0) * STEPS).alias("step"))


def _uses(id_col: str, size_col: str) -> Column:
    """How often the mix takes a document: in every full pass, and in the partial one up to its last rank."""
    return F.col("full") + F.coalesce(_rank(id_col, size_col) <= F.col("last"), F.lit(False)).cast("int")


def plan_mix(docs: DataFrame, targets: DataFrame, schedule: DataFrame, id_col: str = "doc_id",
             source_col: str = "source", size_col: str = "size") -> DataFrame:
    """One row per source with all that ``place`` needs; ``docs`` needs just the three named columns.

    ``full`` passes take every document; one more takes those up to rank
    ``last``. ``slices`` holds the words before and in each slice of each pass.
    """
    sources = materialize(targets.select(
        F.col("source").alias("_source"), "source_size", "target",
        F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("int").alias("full")))
    same = F.col(source_col).eqNullSafe(F.col("_source"))
    rows = docs.select(source_col, id_col, size_col)
    ranks = rows.join(sources, same).groupBy("_source", "target", "source_size", "full", _rank(id_col, size_col).alias("rank")).agg(
        F.sum(size_col).alias("words"))
    until = F.sum("words").over(Window.partitionBy("_source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    fits = ranks.withColumn("middle", until - F.col("words") / 2).where(F.col("middle") < F.col("target") - F.col("full") * F.col("source_size"))
    last = fits.groupBy(F.col("_source").alias("_of")).agg(F.max("rank").alias("last"))
    sources = materialize(sources.join(last, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of"))

    passes = targets.agg(F.max(F.ceil(F.col("target") / F.nullif("source_size", F.lit(0))))).first()[0] or 1
    slots = F.array(*[F.lit(k * SLICES) + F.floor(_draw(id_col, size_col, k + 1) * SLICES) for k in range(passes)])
    used = rows.join(sources, same).select("_source", size_col, F.explode(F.slice(slots, F.lit(1), _uses(id_col, size_col))).alias("slot"))
    counted = used.groupBy("_source", "slot").agg(F.sum(size_col).alias("words"))
    before = F.sum("words").over(Window.partitionBy("_source").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    found = counted.withColumn("before", before).groupBy(F.col("_source").alias("_of")).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("before", "words")))).alias("found"), F.sum("words").alias("stream"))
    slices = found.select("_of", "stream", F.transform(
        F.sequence(F.lit(0), F.lit(passes * SLICES - 1)), lambda k: F.col("found")[k.cast("long")]).alias("slices"))
    segments = _segments(schedule).select(F.col("source").alias("_for"), "segments")
    return materialize(sources.join(slices, F.col("_source").eqNullSafe(F.col("_of")), "left")
                       .join(segments, F.col("_source").eqNullSafe(F.col("_for"))).drop("_of", "_for"))


def place(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size") -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``taken`` and ``positions``, as ``mix`` returns them."""
    names = ["source_size", "target", "taken", "positions"]
    kept = [c for c in docs.columns if c not in names]
    rows = docs.select(F.struct(*kept).alias("_doc"), F.col(source_col).alias("_by"), F.col(id_col).alias("_id"),
                       F.col(size_col).cast("long").alias("_size"))
    rows = rows.join(plan, F.col("_by").eqNullSafe(F.col("_source"))).withColumn("_uses", _uses("_id", "_size"))

    def at(k: int) -> Column:
        draw = _draw("_id", "_size", k + 1) * SLICES
        piece = F.get("slices", (k * SLICES + F.floor(draw)).cast("int"))
        words_before = piece["before"] + (draw - F.floor(draw)) * piece["words"]
        return F.when(F.col("_uses") > k, position(F.coalesce(words_before / F.nullif("stream", F.lit(0)), F.lit(0.0)), F.col("segments")))

    passes = plan.agg(F.max(F.size("slices"))).first()[0] or 0
    positions = F.array_compact(F.array(*map(at, range(max(1, passes // SLICES)))))
    return rows.select("_doc.*", "source_size", "target", (F.col("_uses") * F.col("_size")).alias("taken"), positions.alias("positions"))


def mix(docs: DataFrame, targets: DataFrame, schedule: DataFrame, id_col: str = "doc_id", source_col: str = "source",
        size_col: str = "size") -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``taken`` and ``positions``; columns so named are replaced.

    ``positions`` has one entry in [0, 1] for each time the mix uses the
    document, in the order of the passes; ``taken`` is its size times their
    number. A source's last pass takes documents over a hundredth of its words
    first and fills up with small ones, so taken words miss the target by half
    a small document; in training, large and small ones stand in hash order. A
    null source is a source. Rows with equal id and size are used alike.
    """
    names = {"id_col": id_col, "source_col": source_col, "size_col": size_col}
    return place(docs, plan_mix(docs, targets, schedule, **names), **names)
