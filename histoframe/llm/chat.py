"""Chat conversations as training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only its text
is trained on. Turns are written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text that looks like a
control string gets a backslash after its first character, which :func:`unescaped` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

#: What follows the first character of the control strings of common chat templates.
CONTROL = r"\||/?s>|/?INST\]|</?SYS>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={CONTROL})", r"$1$2")


def _role_written(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_read(role: Column) -> Column:
    pieces = F.split(unescaped(role), r"\\\\")
    return F.array_join(F.transform(pieces, lambda x: F.replace(x, F.lit("\\n"), F.lit("\n"))), "\\")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, example, formatted, loss_start, loss_chars.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored. Characters ``loss_start`` to
    ``loss_start + loss_chars`` (from 0) of ``formatted`` are the reply to train on. Turns after the last
    assistant turn, or a conversation without one, give a last example with nothing to train on, so no
    turn is lost. Null roles and texts count as empty, turns equal in number are ordered by role and
    text, and repeated rows stay repeated turns.
    """
    blank = F.lit("")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), _role_written(t["role"]), F.lit("\n")).alias("head"),
        escaped(t["text"]).alias("body"), (t["role"] == "assistant").alias("reply")))
    conversations = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                     .select("conv_id", written.alias("turns")))
    numbered = conversations.select("conv_id", "turns", F.posexplode("turns").alias("at", "last"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("at")), lambda t: F.concat(
        t["head"], t["body"], F.lit(CLOSE))), "")
    before = F.concat(context, F.col("last.head"))
    return (numbered.where(F.col("last.reply") | (F.col("at") == F.size("turns") - 1))
            .select("conv_id", F.col("at").alias("example"), "last", before.alias("before"))
            .select("conv_id", "example",
                    F.concat("before", "last.body", F.lit(CLOSE)).alias("formatted"),
                    F.length("before").alias("loss_start"),
                    F.when(F.col("last.reply"), F.length("last.body")).otherwise(0).alias("loss_chars")))


def trained_text(formatted: Column, start: Column, chars: Column) -> Column:
    """The text under an example's loss mask, as it was before escaping."""
    return unescaped(F.substring(formatted, start + 1, chars))


def turns_read(formatted: Column) -> Column:
    """The turns of an example, as array<struct<role, text>>, as they were before formatting."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        _role_read(F.substring_index(F.substring(p, F.lit(len(OPEN) + 1), F.length(p)), "\n", 1)).alias("role"),
        unescaped(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))
