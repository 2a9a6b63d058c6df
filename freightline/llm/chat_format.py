"""Chat templates: conversations as one training text each, with typed content parts and a loss mask.

A message consists of parts: text, images, audio and documents. A visitor per kind turns each part into text.
Text is written as it is; every other part becomes a placeholder such as ``<|image|>``, is recorded in
``attachments`` in the order of the placeholders, and counts as many tokens as a model will put in its place. The
model learns from what the assistant says and from nothing else.

    <|im_start|>user<|im_sep|>What is this?<|image|><|im_end|>

Texts can hold the template's own control strings. A backslash is put into every ``<|``, and one more where there are
some already, so no text can end a turn, and ``read_chats`` gives every text back exactly. Two texts that follow each
other directly are divided by ``<|part|>``.

Null roles and texts are empty, a null list of parts is an empty message, null parts are left out, and a part of
an unknown kind is a ``<|file|>`` that counts no tokens. Rows of the same turn are ordered by role and content.
Without messages there are no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.llm.chats import gather_turns
from freightline.llm.columns import computed_once

#: The type of a message's parts; fields that a kind does not use are null.
PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"

START, SEPARATOR, END, PART = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|part|>"

#: Tokens that a model puts in the place of an attachment: 28-pixel patches, 25 a second, 1,024 a page.
TOKENS: dict[str, Callable[[Column], Column]] = {
    "image": lambda part: F.ceil(part["width"] / 28) * F.ceil(part["height"] / 28),
    "audio": lambda part: F.ceil(part["seconds"] * 25),
    "document": lambda part: part["pages"].cast("long") * 1024,
}


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A message that is nothing but text, as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text")))


def format_chats(messages: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``attachments``.

    The texts of the segments, one after the other, are the training text; ``trained`` says which of them the loss counts.
    """
    content = messages.select(F.col(id).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), _complete(messages, parts).alias("parts"))
    gathered = gather_turns(content, "role", "parts", id="id")
    attached = F.filter(F.flatten(F.col("turns.parts")), lambda part: part["kind"] != "text")
    segments = computed_once(F.flatten(F.transform("turns", _message)))
    return gathered.select(F.col("id").alias(id), segments.alias("segments"), F.transform(attached, _attachment).alias("attachments"))


def formatted_text(segments: str = "segments") -> Column:
    """The training text of a conversation."""
    return F.array_join(F.col(segments)["text"], "")


def trained_text(segments: str = "segments") -> Column:
    """What the loss counts, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def read_chats(text: Column) -> Column:
    """The turns of a training text: an array of ``role`` and ``text``; attachments are left out."""
    marks = "|".join([*TOKENS, "file", "part"])

    def turn(part: Column) -> Column:
        said = F.substring_index(F.substring_index(part, END, 1), SEPARATOR, -1)
        return F.struct(
            unescaped(F.substring_index(part, SEPARATOR, 1)).alias("role"),
            unescaped(F.regexp_replace(said, rf"<\|({marks})\|>", "")).alias("text"),
        )

    return F.transform(F.filter(F.split(text, START.replace("|", r"\|")), lambda part: part != ""), turn)


def _complete(messages: DataFrame, parts: str) -> Column:
    """The parts with all fields and a known kind each, nulls left out."""
    given = {f.name for f in messages.schema[parts].dataType.elementType.fields}
    wanted = [field.split(":") for field in PARTS[len("array<struct<") : -2].split(",")]
    known = lambda part: F.when(part["kind"].isin("text", *TOKENS), part["kind"]).otherwise("file")

    def complete(part: Column) -> Column:
        values = {name: part[name] if name in given else F.lit(None) for name, _ in wanted}
        values |= {"kind": known(part), "text": F.coalesce(values["text"], F.lit(""))}
        return F.struct(*[values[name].cast(kind).alias(name) for name, kind in wanted])

    return F.coalesce(F.transform(F.filter(parts, lambda part: part.isNotNull()), complete), F.array().cast(PARTS))


def _message(turn: Column) -> Column:
    """The segments of a message."""
    parts, said = turn["parts"], turn["role"] == "assistant"
    fixed = lambda text: F.array(_segment(text, F.lit(False)))

    def segments(part: Column, place: Column) -> Column:
        text = part["kind"] == "text"
        follows = text & (place > 0) & (F.get(parts, place - 1)["kind"] == "text")
        own = F.array(_segment(F.when(text, escaped(part["text"])).otherwise(F.concat(F.lit("<|"), part["kind"], F.lit("|>"))), text & said))
        return F.when(follows, F.concat(fixed(F.lit(PART)), own)).otherwise(own)

    return F.concat(fixed(F.concat(F.lit(START), escaped(turn["role"]), F.lit(SEPARATOR))), F.flatten(F.transform(parts, segments)), fixed(F.lit(END)))


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _attachment(part: Column) -> Column:
    tokens = F.lit(0).cast("long")
    for kind, count in TOKENS.items():
        tokens = F.when(part["kind"] == kind, F.coalesce(count(part).cast("long"), F.lit(0))).otherwise(tokens)
    return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), tokens.alias("tokens"))
