"""Chat training texts from every participant's perspective.

A dialogue of several people teaches a model more than one part. For each
participant the dialogue is rendered once with that participant as the
assistant, everybody else as a named user, and the spans to learn from covering
just the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Turn numbers that are gathered together before turns are counted.
BLOCK = 256


def _plain(text: Column) -> Column:
    """``text`` without working turn marks: each is broken by a space."""
    return F.replace(F.replace(text, F.lit(OPEN), F.lit("< |im_start|>")), F.lit(CLOSE), F.lit("< |im_end|>"))


def _name(speaker: Column) -> Column:
    """A speaker's name as it stands in a rendered text: letters, digits and ``_.-``."""
    return F.regexp_replace(speaker, r"[^\p{L}\p{N}_.-]", "_")


def _dialogues(rows: DataFrame, part_turns: int) -> DataFrame:
    """``key``, ``part`` and the turns ``said`` in it, from one row per turn.

    Turns are gathered by blocks of their numbers and the blocks counted, so
    even an endless conversation is cut by count without ever being in one task.
    """
    turn, spread = F.col("said.turn"), F.pmod(F.xxhash64("said.speaker", "said.text"), F.lit(1024))
    numbered, block = turn.isNotNull(), F.coalesce(F.floor(turn / BLOCK), F.lit(1 << 60) + spread)
    blocks = rows.groupBy("key", block.alias("block")).agg(F.sort_array(F.concat(
        F.collect_set(F.when(numbered, F.col("said"))), F.collect_list(F.when(~numbered, F.col("said"))))).alias("said"))
    order = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    sizes = blocks.select("key", "block", F.size("said").alias("n"))
    blocks = blocks.join(sizes.withColumn("start", F.sum("n").over(order) - F.col("n")), ["key", "block"])
    touched = F.sequence(F.floor(F.col("start") / part_turns), F.floor((F.col("start") + F.col("n") - 1) / part_turns))
    pieces = blocks.withColumn("part", F.explode(touched))
    begin = F.greatest(F.lit(0), F.col("part") * part_turns - F.col("start"))
    end = F.least(F.col("n"), (F.col("part") + 1) * part_turns - F.col("start"))
    piece = F.struct("block", F.slice("said", (begin + 1).cast("int"), (end - begin).cast("int")).alias("said"))
    return pieces.groupBy("key", "part").agg(F.flatten(F.sort_array(F.collect_list(piece))["said"]).alias("said"))


def perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text", context_speakers: tuple[str, ...] = ("system",), part_turns: int = 1024) -> DataFrame:
    """One row per conversation, participant and part: who is the ``assistant``, ``text`` and ``learn`` spans.

    A dialogue of up to ``part_turns`` turns is one part; a longer one is cut
    after every so many turns, and each later part opens with the conversation's
    first context turn. Turns go by number, then speaker and text; those without
    a number come last, in a fixed order of their own. A numbered turn delivered
    twice counts once. ``context_speakers`` keep their own role in every
    perspective and are no participants; a null speaker is the participant
    'unknown', a null text is empty. Speakers are told apart by their full names,
    of which the text shows letters, digits and ``_.-``. ``learn`` lists
    code-point spans (end exclusive) of the assistant's words with their closing
    mark. A conversation without participants has no rows.
    """
    rows = turns.select(
        F.struct(F.col(conversation_col).alias("id")).alias("key"),
        F.struct(F.col(turn_col).isNull().alias("unnumbered"), F.col(turn_col).alias("turn"),
                 F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("said"))
    context = F.col("said.speaker").isin(*context_speakers)
    who = rows.where(~context).select("key", F.col("said.speaker").alias("assistant")).distinct()
    opening = rows.where(context).groupBy("key").agg(F.min("said").alias("opening"))
    each = _dialogues(rows, part_turns).join(who, "key").join(opening, "key", "left")
    each = each.withColumn("said", F.when((F.col("part") > 0) & F.col("opening").isNotNull(), F.concat(F.array("opening"), "said"))
                           .otherwise(F.col("said")))

    def head(t: Column) -> Column:
        return F.when(t["speaker"] == F.col("assistant"), f"{OPEN}assistant\n").when(
            t["speaker"].isin(*context_speakers), F.concat(F.lit(OPEN), _name(t["speaker"]), F.lit("\n"))).otherwise(
            F.concat(F.lit(f"{OPEN}user name="), _name(t["speaker"]), F.lit("\n")))

    pieces = F.transform("said", lambda t: F.struct(
        head(t).alias("head"), F.concat(_plain(t["text"]), F.lit(CLOSE)).alias("body"), (t["speaker"] == F.col("assistant")).alias("own")))
    span = "struct<start:int,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def advance(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(piece["own"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return each.withColumn("pieces", pieces).select(
        F.col("key.id").alias(conversation_col), "assistant", "part", F.size("pieces").alias("turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("pieces", start, advance, lambda state: state["spans"]).alias("learn"))
