"""Training text for preference pairs of conversations, a row per turn.

The turns that the chosen and the rejected conversation begin with alike are
rendered once, as the prompt. What follows in each is a completion, with a mask of
the characters that the assistant wrote. Turns are never gathered by conversation,
so one may be as long as the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HEAD, BREAK, END = "<|", "|>\n", "<|end|>\n"


def _ranked(turns: DataFrame) -> DataFrame:
    """The turns with their rank in the order of side, id, turn, role and text, counted without gaps."""
    order = ("good", "id", "turn", "role", "text")
    rows = (
        turns.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")).checkpoint()
    )
    ahead, starts = 0, []
    for r in sorted(rows.groupBy("slice").count().collect()):
        starts.append((r["slice"], ahead))
        ahead += r["count"]
    begins = turns.sparkSession.createDataFrame(starts, "slice int, ahead long")
    return rows.join(F.broadcast(begins), "slice").withColumn("rank", F.col("ahead") + F.col("at")).drop("slice", "ahead", "at")


def format_pairs(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of every id in both tables: id, shared_turns, part, position, text and mask.

    ``part`` is prompt, chosen or rejected; a part's texts in the order of
    ``position`` make up its whole text. The tables have a row per turn. Turns go by
    number, then by role and text; a row that repeats exactly counts once. A null
    role is ``user`` and a null text is empty; a null turn comes first, and a null
    id is an id of its own. An id that only one table has makes no pair. The mask
    (start from 0, length) covers the assistant's words in a completion's turn and
    the end mark after them; other turns have none. Equal conversations have no
    completions.
    """
    pick = lambda rows, good: rows.select(
        F.lit(good).alias("good"), F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("user")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    turns = _ranked(pick(chosen, True).unionByName(pick(rejected, False)).distinct())
    side = lambda good: F.when(F.col("good") == good, F.col("rank"))
    pairs = turns.groupBy(F.col("id").alias("pair")).agg(F.min(side(True)).alias("a"), F.min(side(False)).alias("b"), F.count(side(True)).alias("n")).dropna(subset=["a", "b"])
    placed = turns.join(pairs, turns["id"].eqNullSafe(pairs["pair"])).select("id", "good", "role", "text", "n", (F.col("rank") - F.when(F.col("good"), F.col("a")).otherwise(F.col("b"))).alias("position"))
    # A turn that both have at the same position is there twice.
    single = placed.groupBy("id", "position", "role", "text").count().where("count = 1")
    first = single.groupBy(F.col("id").alias("pair")).agg(F.min("position").alias("first"))
    shared = F.coalesce("first", "n")
    part = F.when(F.col("position") < shared, F.when(F.col("good"), "prompt")).when(F.col("good"), "chosen").otherwise("rejected")
    head = F.concat(F.lit(HEAD), F.col("role"), F.lit(BREAK))
    mask = F.struct(F.length(head).alias("start"), (F.length("text") + len(END.strip())).alias("length"))
    return placed.join(first, placed["id"].eqNullSafe(first["pair"]), "left").withColumn("part", part).where("part is not null").select(
        F.col("id").alias(id_col), shared.cast("int").alias("shared_turns"), "part", "position", F.concat(head, "text", F.lit(END)).alias("text"),
        F.when((F.col("role") == "assistant") & (F.col("part") != "prompt"), mask).alias("mask"),
    )
