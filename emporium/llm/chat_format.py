r"""Conversations as single training strings.

A message holds typed parts: text, image, audio or document. A visitor turns
each part into its stretch of the string. Text is written as it is, an
attachment as a placeholder of its kind; attachments are recorded in order
with their address and the number of tokens that they expand to. A turn reads

    <|turn|>role<|text|>parts<|end|>

and every control string starts with ``<|``. Inside roles and texts that start
is broken by a backslash, and one more is added where backslashes already
stand there, so that no text can pass for a control string and reading back
gives every text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
#: Kinds of attachments with a placeholder of their own; any other is ``<|unknown|>``.
ATTACHMENTS = ["image", "audio", "document"]
#: Side of the image square and seconds of sound that one token stands for; tokens of a document page.
IMAGE_PATCH, AUDIO_STEP, PAGE_TOKENS = 28, 0.04, 1024


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """A message that consists of one text."""
    rest = [F.lit(None).alias(name) for name in ("uri", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *rest).cast(PART_TYPE))


def _is_text(part: Column) -> Column:
    return part["kind"].eqNullSafe(F.lit("text"))


def _joined(parts: Column) -> Column:
    """The parts with neighbouring texts made one: a control string may begin in
    one and end in the next."""

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        text = F.struct(F.lit("text").alias("kind"), F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit(""))).alias("text"))
        both = F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(text))
        own = F.array(F.struct(part["kind"].alias("kind"), part["text"].alias("text")))
        return F.when((F.size(done) > 0) & _is_text(last) & _is_text(part), both).otherwise(F.concat(done, own))

    return F.aggregate(parts, F.array().cast("array<struct<kind:string,text:string>>"), add)


def _written(part: Column) -> Column:
    kind = F.when(part["kind"].isin(*ATTACHMENTS), part["kind"]).otherwise("unknown")
    return F.when(_is_text(part), escaped(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>")))


def _tokens(part: Column) -> Column:
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    return F.coalesce(
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] / AUDIO_STEP))
        .when(part["kind"] == "document", part["pages"].cast("long") * PAGE_TOKENS),
        F.lit(0),
    )


def format_chats(messages: DataFrame, conv: str, turn: str, role: str, parts: str, learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``attachments``
    (turn, kind, uri, n_tokens) and ``loss``, the stretches to learn from as
    (turn, begin, length), counted from the start of their turn's stretch.

    ``parts`` is an array of ``PART_TYPE``. Messages go by turn, those without
    one last; ties go by role and content, and repeated rows are repeated
    turns. A null role, text or part list is empty. A conversation is one
    string and so one row, whatever its length. Extra columns are ignored."""
    given = F.coalesce(F.col(parts), F.array().cast(f"array<{PART_TYPE}>"))
    written = messages.select(
        F.col(conv).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.array_join(F.transform(_joined(given), _written), "").alias("content"),
        F.transform(
            F.filter(given, lambda p: ~_is_text(p)),
            lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), _tokens(p).alias("n_tokens")),
        ).alias("attached"),
    )
    ordered = F.sort_array(F.collect_list(F.struct(F.isnull("turn").alias("unplaced"), "turn", "role", "content", "attached")))

    def header(turn: Column) -> Column:
        return F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT))

    loss = F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), F.length(header(t)).alias("begin"), F.length(t["content"]).alias("length"), t["role"].alias("role")
    ))
    attachments = F.transform("turns", lambda t, i: F.transform(
        t["attached"], lambda a: F.struct(i.alias("turn"), a["kind"].alias("kind"), a["uri"].alias("uri"), a["n_tokens"].alias("n_tokens"))
    ))
    return written.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(header(t), t["content"], F.lit(END))), "").alias("formatted"),
        F.flatten(attachments).alias("attachments"),
        F.transform(
            F.filter(loss, lambda s: s["role"] == learned),
            lambda s: F.struct(s["turn"].alias("turn"), s["begin"].alias("begin"), s["length"].alias("length")),
        ).alias("loss"),
    )


def _pieces(formatted: Column) -> Column:
    """The stretch of each turn, without its end mark."""
    cut = F.split(formatted, r"<\|end\|>")
    return F.slice(cut, 1, F.size(cut) - 1)


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn, read back from a formatted conversation."""

    def turn(piece: Column) -> Column:
        halves = F.split(F.substr(piece, F.lit(len(TURN) + 1)), r"<\|text\|>")
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(halves[1]).alias("text"))

    return F.transform(_pieces(formatted), turn)


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""

    def stretch(span: Column, pieces: Column) -> Column:
        return unescaped(F.substr(F.get(pieces, span["turn"]), span["begin"] + 1, span["length"]))

    masked = F.transform(F.array(_pieces(formatted)), lambda pieces: F.array_join(F.transform(loss, lambda s: stretch(s, pieces)), ""))
    return masked[0]
