"""Training dialogues from every participant's point of view.

A conversation is rendered once for each speaker: that speaker becomes the
assistant, whose words are learned, and all others become named users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Consecutive turn numbers in one rendered part; longer conversations give several parts.
TURNS = 64

_HEADER = """'<|im_start|>' || CASE WHEN speaker = perspective THEN 'assistant' WHEN speaker = 'system' THEN 'system'
    ELSE 'user name=' || regexp_replace(speaker, '[^\\\\p{L}\\\\p{N}_.-]+', '_') END || '\\n'"""


def perspectives(turns: DataFrame) -> DataFrame:
    """Render each conversation from the perspective of each of its speakers.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker; ``system`` stays
    the system for everybody) and ``text``. Returns ``conv_id``,
    ``perspective``, ``part`` (0, 1, ... in steps of 64 turn numbers),
    ``n_turns``, ``text`` and ``learned``: the spans of ``text``, in code
    points with exclusive ends, that the speaker said, each with its end mark.
    The first part's system turns are repeated in every later one. Marks of
    turns inside a text are broken up, so no text can open or end a turn.

    A null speaker is called ``unknown``, a null text is empty. Turns without a
    number come first, equal numbers go by speaker and text, and repeated rows
    count once. Conversations of only system turns have no perspective. Rows
    without a conversation id belong to none and are left out.
    """
    turns = (turns.where("conv_id IS NOT NULL")
             .select("conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
                     F.coalesce("role", F.lit("unknown")).alias("speaker"), F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >").alias("said")).distinct())
    speakers = turns.where("speaker <> 'system'").select("conv_id", F.col("speaker").alias("perspective")).distinct()
    pieces = (turns.join(speakers, "conv_id").withColumn("header", F.expr(_HEADER))
              .withColumn("body", F.concat("said", F.lit("<|im_end|>\n"))))
    own = f"greatest(turn, 0) div {TURNS}"
    last = turns.groupBy("conv_id").agg(F.max(F.expr(own)).alias("last"))
    placed = (pieces.join(last, "conv_id").withColumn("own", F.expr(own))
              .withColumn("part", F.explode(F.expr("if(speaker = 'system' AND own = 0, sequence(0L, last), array(own))"))))
    parts = (placed.groupBy("conv_id", "perspective", "part")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "said", "header", "body"))).alias("turns"),
                  F.bool_or(F.col("own") == F.col("part")).alias("has_own")).where("has_own"))
    # Each turn's end in the text, as a running sum of lengths.
    ends = parts.withColumn("ends", F.expr("""aggregate(turns, array(0), (ends, t) ->
        ends || array(element_at(ends, -1) + char_length(t.header) + char_length(t.body)))"""))
    return ends.select(
        "conv_id", "perspective", "part", F.size("turns").cast("bigint").alias("n_turns"),
        F.expr("array_join(transform(turns, t -> t.header || t.body), '')").alias("text"),
        F.expr("""filter(transform(turns, (t, i) -> if(t.speaker = perspective, named_struct(
            'start', ends[i] + char_length(t.header), 'end', ends[i + 1] - 1), NULL)), s -> s IS NOT NULL)""").alias("learned"))
