"""Chat training text from trees of replies.

A conversation is a tree: several replies may answer one message.  Repeated self-joins
double the distance each message sees towards its root, so a thread of n messages takes
about log2(n) joins.  That gives every root-to-leaf branch its length and its total
score.  The best branches of each conversation are kept, and each becomes one text with
a mask that marks what the assistant says.

A message whose parent does not exist starts a tree.  Messages that answer each other in
a circle have no root and are left out.  Null scores count as 0, null texts and roles as
empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presslab.session import checkpoint_root
from presslab.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>\n"


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, leaf, branch, node_id, depth): the messages of each conversation's best branches.

    ``messages`` has ``conv_id``, ``node_id`` (unique in its conversation), ``parent_id``
    and ``score``.  Branches rank by total score; the smaller leaf wins a tie.
    """
    checkpoint_root(messages.sparkSession)
    own = messages.select("conv_id", "node_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    present = own.select("conv_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("present"))
    jump = (own.join(present, ["conv_id", "parent_id"], "left")
            .select("conv_id", "node_id", F.when(F.col("present"), F.col("parent_id")).alias("up"), "total", F.lit(1).alias("depth"))
            .checkpoint())
    parents = jump.where("up is not null").select("conv_id", F.col("up").alias("node_id")).distinct()
    longest = jump.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    levels = []
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        levels.append(jump.where("up is not null").select("conv_id", "node_id", "up"))
        above = jump.select("conv_id", F.col("node_id").alias("up"), F.col("up").alias("higher"),
                            F.col("total").alias("more"), F.col("depth").alias("further"))
        moved = (jump.where("up is not null").join(above, ["conv_id", "up"])
                 .select("conv_id", "node_id", F.col("higher").alias("up"), (F.col("total") + F.col("more")).alias("total"),
                         (F.col("depth") + F.col("further")).alias("depth")))
        jump = moved.unionByName(jump.where("up is null")).checkpoint()  # messages that see their root rest
    rooted = jump.where("up is null")
    leaves = rooted.join(parents, ["conv_id", "node_id"], "left_anti")
    rank = Window.partitionBy("conv_id").orderBy(F.desc("total"), "node_id")
    walk = (leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= branches)
            .select("conv_id", F.col("node_id").alias("leaf"), "branch", "node_id"))
    for level in reversed(levels):
        walk = (walk.join(level, ["conv_id", "node_id"], "left")
                .select("conv_id", "leaf", "branch", F.explode(F.array_compact(F.array("node_id", "up"))).alias("node_id")))
    return walk.join(rooted.select("conv_id", "node_id", "depth"), ["conv_id", "node_id"])


def escaped(text: Column) -> Column:
    """No control string can stand in the result; ``unescaped`` gives the text back."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escaped_role(role: Column) -> Column:
    """A role keeps to one line."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\\n")).cast("string")


def formatted(messages: DataFrame, branches: int = 1, speaker: str = "assistant") -> DataFrame:
    """(conv_id, branch, text, mask): one text per branch; ``mask`` lists (start, length) of what ``speaker`` says.

    ``messages`` also has ``role`` and ``text``.
    """
    head = F.concat(F.lit(START), escaped_role(F.col("role")), F.lit("\n"))
    turns = (best_branches(messages, branches)
             .join(messages.select("conv_id", "node_id", "role", "text"), ["conv_id", "node_id"])
             .select("conv_id", "branch", "depth", head.alias("head"), escaped(F.col("text")).alias("body"),
                     (F.coalesce("role", F.lit("")) == speaker).alias("counts")))
    before = Window.partitionBy("conv_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    row = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn"))
    span = F.when(F.col("counts"), F.struct(F.col("at").alias("start"), F.length("body").cast("long").alias("length")))
    return placed.groupBy("conv_id", "branch").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(row)), lambda t: t["turn"]), "").alias("text"),
        F.sort_array(F.collect_list(span)).alias("mask"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted text."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n(?=<\|im_start\|>|\z)", -1), lambda t: t != "")

    def turn(piece: Column) -> Column:
        inner = F.substring(piece, F.lit(len(START) + 1), F.length(piece))
        role = F.regexp_extract(inner, r"(?s)\A((?:\\.|[^\\\n])*+)\n", 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(inner, F.length(role) + 2, F.length(inner))).alias("text"))

    return F.transform(pieces, turn)


def masked_text(text: Column, mask: Column) -> Column:
    """Everything under the mask, in order, with nothing in between."""
    return F.array_join(F.transform(mask, lambda m: unescaped(F.substring(text, (m["start"] + 1).cast("int"), m["length"].cast("int")))), "")


def as_messages(turns: DataFrame) -> DataFrame:
    """Conversations stored turn by turn, as trees without branches; equal turn numbers follow role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.withColumn("node_id", F.row_number().over(order))
            .select("conv_id", "node_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each conversation's formatted text."""
    made = formatted(as_messages(turns)).select("conv_id", "text", "mask", read_turns(F.col("text")).alias("turns"),
                                                masked_text(F.col("text"), F.col("mask")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))
