"""Chat conversations to prefix-target training examples, and back.

Every assistant turn becomes one example: all turns before it are context and
only its own text is trainable. A conversation that does not end in an
assistant turn gets one more example without a target, so no turn is lost.

A turn is written ``<turn>ROLE\\nTEXT</turn>\\n``. ``&`` and ``<`` inside roles and
texts are escaped, so no text can open or close a turn, and reading back restores
every character. The plan is one shuffle by conversation; the rest are SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
ASSISTANT = "assistant"


def _escape(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def _unescape(c: Column) -> Column:
    for written, meant in (("&lt;", "<"), ("&nl;", "\n"), ("&amp;", "&")):
        c = F.replace(c, F.lit(written), F.lit(meant))
    return c


def _header(role: Column) -> Column:
    """The opening of a turn; a line break inside a role is escaped, as it ends the role."""
    return F.concat(F.lit(OPEN), F.replace(_escape(role), F.lit("\n"), F.lit("&nl;")), F.lit("\n"))


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """Examples (conv_id, example, n_turns, text, loss_start, loss_length, is_last) from (conv_id, turn, role, text).

    ``loss_start`` and ``loss_length`` count characters of ``text`` and mark the
    trainable span; both are 0 in an example without a target. NULL roles and
    texts count as empty, a NULL conv_id as a conversation of its own. Turns
    with equal numbers are ordered by role and text, and repeated rows stay
    repeated turns. Other columns are ignored; an empty table gives no examples.
    """
    conversations = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = conversations.select("conv_id", F.transform("turns", lambda t: F.struct(
        _header(t["role"]).alias("header"), _escape(t["text"]).alias("body"),
        (t["role"] == ASSISTANT).alias("target"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: F.element_at("turns", i)["target"] | (i == F.size("turns")))
    examples = written.select("conv_id", "turns", F.posexplode(ends).alias("example", "n_turns"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("n_turns") - 1),
                                       lambda t: F.concat(t["header"], t["body"], F.lit(CLOSE))), "")
    last = F.element_at("turns", F.col("n_turns"))
    return examples.select(
        "conv_id", "example", "n_turns", (F.col("n_turns") == F.size("turns")).alias("is_last"),
        context.alias("context"), last.alias("last"),
    ).select(
        "conv_id", "example", "n_turns", "is_last",
        F.concat("context", "last.header", "last.body", F.lit(CLOSE)).alias("text"),
        F.when(F.col("last.target"), F.length("context") + F.length("last.header")).otherwise(0).alias("loss_start"),
        F.when(F.col("last.target"), F.length("last.body")).otherwise(0).alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The array of (role, text) turns that a formatted example holds."""
    bodies = F.filter(F.split(text, CLOSE, -1), lambda x: x != "")
    lines = F.transform(bodies, lambda x: F.substring(x, F.lit(len(OPEN) + 1), F.length(x)))
    return F.transform(lines, lambda x: F.struct(
        _unescape(F.substring_index(x, "\n", 1)).alias("role"),
        _unescape(F.substring(x, F.locate("\n", x) + 1, F.length(x))).alias("text")))


def read_target(text: Column, loss_start: Column, loss_length: Column) -> Column:
    """The trainable text of an example, unescaped."""
    return _unescape(F.substring(text, loss_start + 1, loss_length))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold when read back.

    ``turns_sha256`` covers role, line break, text and line break of every turn
    of the last example; ``loss_chars`` and ``loss_sha256`` cover the trainable
    spans in order; ``formatted_chars`` is the length of all examples. The
    examples stay in the partition of their conversation, so only digests and
    trainable spans are gathered, not the repeated contexts.
    """
    examples = prefix_target_examples(turns)
    back = F.array_join(F.transform(read_turns(F.col("text")),
                                    lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id", "n_turns", F.length("text").alias("chars"),
        F.when(F.col("is_last"), F.sha2(back, 256)).alias("turns_sha256"),
        F.struct("example", read_target(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("text"))
        .alias("target"))
    grouped = read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("target"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"), F.count(F.lit(1)).alias("n_examples"))
    return grouped.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                          F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_examples")
