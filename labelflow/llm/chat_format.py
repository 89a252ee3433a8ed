r"""Chat transcripts as training text, with a loss mask and attachments.

A turn becomes ``<|start|>role<|text|>content<|end|>``.  Content is a list of
typed parts: text stays text, and an image, audio clip or document leaves a
placeholder, a record of what it refers to, and the number of tokens that the
model will put in its place.

Texts may hold control strings themselves.  Each one gets a backslash behind its
first character (``<|end|>`` becomes ``<\|end|>``, and ``<\|end|>`` becomes
``<\\|end|>``), so that none of them can act as a control string and taking one
backslash away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"

#: Placeholder and tokens per unit of each kind of attachment: image tiles, seconds of audio, document pages.
ATTACHMENTS = {"image": ("<|image|>", 256), "audio": ("<|audio|>", 25), "document": ("<|document|>", 1024)}

PART = "struct<kind:string,text:string,ref:string,units:int>"

_CONTROL = r"(\|(?:start|text|end|image|audio|document)\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without a control string; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A content list that holds one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units")))


def _of_attachment(part: Column, value: int) -> Column:
    """The placeholder (0) or tokens per unit (1) of a part's kind; null for text, which unknown and null kinds count as."""
    return F.coalesce(*[F.when(part["kind"] == kind, F.lit(values[value])) for kind, values in ATTACHMENTS.items()])


def _flatten(parts: Column) -> Column:
    """A content list as one text.

    Neighbouring texts are joined before they are escaped, because a control
    string may begin in one of them and end in the next.
    """
    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))

    def visit(seen: Column, part: Column) -> Column:
        placeholder = _of_attachment(part, 0)
        after_text = F.struct(seen["done"].alias("done"), F.concat(seen["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))
        after_attachment = F.struct(F.concat(seen["done"], escape(seen["text"]), placeholder).alias("done"), F.lit("").alias("text"))
        return F.when(placeholder.isNull(), after_text).otherwise(after_attachment)

    return F.aggregate(parts, nothing, visit, lambda seen: F.concat(seen["done"], escape(seen["text"])))


def format_chats(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, ``loss``, ``attachments`` and ``attachment_tokens``.

    ``parts`` is an array of ``PART``.  ``loss`` lists start and length, in
    characters of ``formatted``, of what the model learns to write: the content
    of each ``learn_from`` turn.  ``attachments`` lists turn, kind, reference and
    tokens in order of appearance.

    Turns are ordered by number, then role and content, so rows that repeat a
    turn number have a fixed order too; rows that are repeated stay.  Null roles,
    contents and texts count as empty, a null turn comes last, and rows without
    a conversation id form one conversation.
    """
    content = F.coalesce(F.col(f"`{parts}`"), F.array().cast(f"array<{PART}>"))
    attached = F.filter(content, lambda p: F.coalesce(p["kind"].isin(*ATTACHMENTS), F.lit(False)))
    rows = messages.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        _flatten(content).alias("content"),
        F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), (F.coalesce(p["units"], F.lit(1)) * _of_attachment(p, 1)).cast("long").alias("tokens"))).alias("attached"),
    )
    rows = rows.withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT)))
    size = F.length("head") + F.length("content") + len(END)
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_last("turn"), "role", "content").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(size.cast("long")).over(order))
    learned = (F.col("role") == learn_from).alias("learned")
    span = F.struct((F.col("end") - F.length("content") - len(END)).alias("start"), F.length("content").alias("length"))
    turns = F.sort_array(F.collect_list(F.struct("end", "turn", F.concat("head", "content", F.lit(END)).alias("text"), span.alias("span"), learned, "attached")))
    chats = rows.groupBy("conversation").agg(turns.alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(t["attached"], lambda a: F.struct(t["turn"].alias("turn"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return chats.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation; placeholders stay in the text."""
    turns = F.split(formatted, r"<\|end\|>")
    turns = F.slice(turns, 1, F.size(turns) - 1)
    mark = len(START) + 1
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1).substr(F.lit(mark), F.length(t))).alias("role"),
            unescape(t.substr(F.instr(t, TEXT) + len(TEXT), F.length(t))).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), s["length"]))), "")
