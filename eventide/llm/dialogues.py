"""Rendering a dialogue once from the perspective of each speaker, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.session import table_path

SEGMENT = 256  # turns rendered into one text, unless the caller says otherwise
RANGE = 4096  # values of ``turn`` whose rows one task numbers


def unmarked(text: Column) -> Column:
    """A text in which nothing reads as the start or end of a turn."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """For every speaker of a dialogue, render it with that speaker as the assistant.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns
    are ignored. All other speakers become users that carry their names. System
    turns stay system turns and have no perspective. Only the assistant's texts,
    with their end marks, are to be learnt; ``masks`` holds their character ranges
    in ``rendered``.

    A null speaker is named ``unknown``, a null text is empty, and marks inside a text
    or a name are broken up, as are lines inside a name. Repeated turns all appear.
    Dialogues of more than ``segment`` turns are rendered in segments. Rows without a
    ``conv_id`` are left out.

    Returns per dialogue, speaker and segment ``conv_id``, ``perspective``, ``segment``,
    ``n_turns``, ``rendered`` and ``masks``, an array of ``start`` and ``end``.
    """
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
        unmarked(F.coalesce("text", F.lit(""))).alias("said"))
    # Rows without a turn come first, in a block of their own.
    blocks = said.withColumn(scan.BLOCK, F.coalesce(F.floor(F.col("turn") / RANGE).cast("long"), F.lit(-2**63)))
    placed = scan.positions(blocks, "conv_id", ["turn", "speaker", "said"], "place").withColumn("place", F.col("place") - 1)
    speakers = said.where("speaker <> 'system'").select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    head = F.concat(F.lit("<|im_start|>"), F.when(own, "assistant").when(F.col("speaker") == "system", "system")
                    .otherwise(F.concat(F.lit("user name="), F.translate(unmarked(F.col("speaker")), "\r\n", "  "))), F.lit("\n"))
    views = placed.join(speakers, "conv_id").select(
        "conv_id", "perspective", F.floor(F.col("place") / segment).alias("segment"), "place", own.alias("own"),
        F.length(head).alias("head"), F.concat(head, "said", F.lit("<|im_end|>\n")).alias("piece"))
    before = Window.partitionBy("conv_id", "perspective", "segment").orderBy("place")
    end = F.sum(F.length("piece")).over(before)
    return (views.withColumn("end", end)
            .withColumn("start", F.col("end") - F.length("piece") + F.col("head"))
            .groupBy("conv_id", "perspective", "segment")
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", "piece", "own", "start", "end"))).alias("pieces"))
            .select("conv_id", "perspective", "segment", "n_turns", F.array_join("pieces.piece", "").alias("rendered"),
                    F.transform(F.filter("pieces", lambda p: p["own"]),
                                lambda p: F.struct(p["start"].alias("start"), (p["end"] - 1).alias("end"))).alias("masks")))


def dialogue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table ``conversations`` rendered for every speaker."""
    return rotate_perspectives(spark.read.parquet(table_path(base_dir, "conversations")))
