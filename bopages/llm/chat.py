"""Conversations of typed parts as training text with a loss mask, by DataFrame functions alone."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A part of a message. Text parts fill ``text``; attachments name their file in ``ref`` and give their size.
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


@dataclass(frozen=True)
class Template:
    """Marks around turns and attachments, and the tokens that a model spends on an attachment."""

    begin: str = "<|im_start|>"
    says: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    placeholders: dict[str, str] = field(default_factory=lambda: {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"})
    #: Control strings of other common templates; tokenizers may know them, so they are escaped as well.
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    #: Pixels on each side of an image patch that becomes a token.
    patch: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 768
    #: Role whose texts are learned.
    learned: str = "assistant"

    def controls(self) -> tuple[str, str]:
        """Patterns of the first characters of all control strings and of what follows them."""
        marks = [self.begin, self.says, self.end, *self.placeholders.values(), *self.foreign]
        firsts = sorted({mark[0] for mark in marks})
        if any(first in mark[1:] for mark in marks for first in firsts) or "\\" in "".join(marks):
            raise ValueError("control strings must not overlap or hold a backslash")
        return "[" + "".join(map(re.escape, firsts)) + "]", "|".join(re.escape(mark[1:]) for mark in marks)


def escape(text: Column, template: Template = Template()) -> Column:
    """``text`` with one more backslash after the first character of each control string in it."""
    first, rest = template.controls()
    return F.regexp_replace(text, rf"({first})(\\*)({rest})", r"$1\\$2$3")


def unescape(text: Column, template: Template = Template()) -> Column:
    """The text that ``escape`` was given."""
    first, rest = template.controls()
    return F.regexp_replace(text, rf"({first})\\(\\*)({rest})", "$1$2$3")


def text_parts(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with each text as the only part of its message."""
    part = F.from_json(F.lit("{}"), PART).withField("type", F.lit("text")).withField("text", F.col("text"))
    return turns.select("conv_id", "turn", "role", F.array(part).alias("content"))


def _tokens(part: Column, template: Template) -> Column:
    """Tokens that the placeholder of an attachment stands for; one if its size is unknown."""
    patches = F.ceil(part["width"] / template.patch) * F.ceil(part["height"] / template.patch)
    seconds = F.ceil(part["seconds"] * template.tokens_per_second)
    by_kind = F.when(part["type"] == "image", patches).when(part["type"] == "audio", seconds).otherwise(part["pages"] * template.tokens_per_page)
    return F.greatest(F.lit(1), F.coalesce(by_kind, F.lit(1))).cast("long")


def _visit(part: Column, learned: Column, template: Template) -> Column:
    """Text of a part, whether it is learned, and what it attaches (null for text)."""
    placeholder = F.lit(None).cast("string")
    for kind, mark in template.placeholders.items():
        placeholder = F.when(part["type"] == kind, F.lit(mark)).otherwise(placeholder)
    attached = F.struct(part["type"].alias("type"), part["ref"].alias("ref"), _tokens(part, template).alias("tokens"))
    return F.struct(
        F.coalesce(placeholder, escape(part["text"], template), F.lit("")).alias("text"),
        (learned & placeholder.isNull()).alias("loss"),
        F.when(placeholder.isNotNull(), attached).alias("attached"),
    )


def formatted(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conversation of ``messages`` (conv_id, turn, role, content; content an array of ``PART``).

    Columns: conv_id; text, the whole formatted conversation; segments (text, loss), the same text in pieces,
    of which those with ``loss`` are to be learned; attachments (place, type, ref, tokens), in the order of
    their placeholders; attachment_tokens, their sum.

    Turns follow their number, null first, and equal numbers their role and text.  A null role, content or text
    counts as empty, and so does a part of unknown type without text.  Control strings inside texts and roles
    are escaped, so that the turns can be read back (``turns``).  Rows without conv_id form one conversation.
    Repeated rows are turns of their own.  An empty table gives an empty result.  A conversation is one row, so its text must fit one.
    """
    role = F.coalesce("role", F.lit(""))
    nothing = F.lit(None).cast("struct<type:string,ref:string,tokens:bigint>").alias("attached")

    def mark(text: Column) -> Column:
        return F.array(F.struct(text.alias("text"), F.lit(False).alias("loss"), nothing))

    content = F.transform(F.coalesce("content", F.array().cast(f"array<{PART}>")), lambda part: _visit(part, role == template.learned, template))
    pieces = F.concat(mark(F.concat(F.lit(template.begin), escape(role, template), F.lit(template.says))), content, mark(F.lit(template.end)))
    turn = F.struct(F.col("turn"), role.alias("role"), pieces.alias("pieces"))
    whole = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", F.flatten("turns.pieces").alias("pieces"))
    attached = F.filter("pieces.attached", lambda a: a.isNotNull())
    placed = F.transform(attached, lambda a, i: F.struct((i + 1).alias("place"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))
    return whole.select(
        "conv_id",
        F.array_join("pieces.text", "").alias("text"),
        F.transform("pieces", lambda p: F.struct(p["text"].alias("text"), p["loss"].alias("loss"))).alias("segments"),
        placed.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def turns(text: Column, template: Template = Template()) -> Column:
    """Array of (role, text) read back from a formatted conversation; placeholders stay in the texts."""
    pieces = F.split(text, re.escape(template.end), -1)
    said = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda piece: F.split(piece, re.escape(template.says), 2))
    return F.transform(
        said,
        lambda pair: F.struct(
            unescape(F.substring(pair[0], len(template.begin) + 1, 2**31 - 1), template).alias("role"),
            unescape(pair[1], template).alias("text"),
        ),
    )


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask as it was before formatting, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")
