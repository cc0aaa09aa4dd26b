"""Format conversations for fine-tuning: one example per assistant reply.

Each assistant turn becomes an example of its own: all preceding turns are
context, and only that reply is trainable. What follows the last reply (or a
conversation without one) becomes a last example with an empty target, so every
turn is in the output.

A turn is written ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and
a line end. Control strings inside texts are broken by a backslash after their
first character; one more backslash is added where some are there already, so
removing one restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What may follow the first character of a control string, in this and other common chat templates.
CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROL}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL}))", "$1$2")


def _escape_role(role: Column) -> Column:
    """A role is a single line without markers: percent signs, line ends and angle brackets are spelt out."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")),
                     F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")),
                     F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training examples of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (0, 1, ... within the conversation), text,
    loss_start and loss_length: the trainable part in characters, empty for a
    last example that only carries the remaining turns. Turns are ordered by
    turn, role and text, nulls first; repeated rows are repeated turns. Null
    texts and roles count as empty. A conversation must fit into memory, as its
    examples must.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = turns.select("conv_id", turn.alias("t")).groupBy("conv_id") \
        .agg(F.array_sort(F.collect_list("t")).alias("turns")) \
        .withColumn("heads", F.transform("turns", lambda t: F.concat(F.lit(START), _escape_role(t.role), F.lit("\n")))) \
        .withColumn("texts", F.transform("turns", lambda t: escape(t.text)))
    last = F.size("turns") - 1
    replies = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("turns", i).role == "assistant")
    ends = written.withColumn("replies", replies).withColumn(
        "ends", F.when(F.coalesce(F.try_element_at("replies", F.lit(-1)) == last, F.lit(False)), F.col("replies"))
        .otherwise(F.concat("replies", F.array(last))))
    examples = ends.select("*", F.posexplode("ends").alias("example", "end"))
    whole = F.zip_with(F.slice("heads", F.lit(1), F.col("end") + 1), F.slice("texts", F.lit(1), F.col("end") + 1),
                       lambda head, text: F.concat(head, text, F.lit(END + "\n")))
    reply = F.get("texts", F.col("end"))
    text = F.array_join(whole, "")
    trainable = F.get("turns", F.col("end")).role == "assistant"
    loss_length = F.when(trainable, F.length(reply)).otherwise(0)
    return examples.select("conv_id", "example", text.alias("text"), loss_length.alias("loss_length")) \
        .withColumn("loss_start", F.length("text") - F.col("loss_length") - len(END + "\n")) \
        .select("conv_id", "example", "text", "loss_start", "loss_length")


def read_conversations(examples: DataFrame) -> DataFrame:
    """Read formatted examples back, one row per conversation.

    conv_id, turns (array of role and text, from the longest context), trained
    (all text under the loss masks, in order) and formatted_chars (over all examples).
    """
    masked = F.expr("substring(text, loss_start + 1, loss_length)")
    rows = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", masked.alias("text")))).alias("masked"))
    blocks = F.split(F.expr(f"substring(text, 1, length(text) - {len(END) + 1})"), r"<\|im_end\|>\n", -1)
    turns = F.transform(blocks, lambda b: F.struct(
        _unescape_role(F.substring_index(F.substring(b, len(START) + 1, 2 ** 31 - 1), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(b, r"\A[^\n]*\n", "")).alias("text")))
    return rows.select("conv_id", turns.alias("turns"),
                       F.array_join(F.transform("masked", lambda m: unescape(m.text)), "").alias("trained"),
                       "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the examples back, and digest what they hold.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end per turn),
    loss_chars and loss_sha256 (all trainable text), formatted_chars.
    """
    back = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       "formatted_chars")
