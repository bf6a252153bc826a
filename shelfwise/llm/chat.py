"""Formatting conversations as training text, with typed content parts.

A turn's content is a list of parts: text, image, audio or document. A visitor flattens them in
order: text is escaped, every other part becomes a placeholder, and its reference and the number of
tokens that it will take are recorded. Turns stand between markers. Control strings that occur
inside texts are broken up by an escape character, so no text can pass for a marker, and
`unescape` restores the original exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,units:int>"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, placeholders and the tokens that one unit of each attachment takes.

    A unit is an image tile, a second of audio or a page of a document.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "\n"
    turn_end: str = "<|end|>\n"
    escape: str = "␛"
    tokens_per_unit: dict[str, int] = field(
        default_factory=lambda: {"image": 256, "audio": 25, "document": 768})
    other_controls: tuple[str, ...] = (
        "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
        "<|endoftext|>", "<|startoftext|>")

    def placeholder(self, kind: str) -> str:
        return f"<|{kind}|>"

    def controls(self) -> list[str]:
        return [self.turn_start, self.turn_end.strip(), *map(self.placeholder, self.tokens_per_unit),
                *self.other_controls]


def escape(text: Column, template: ChatTemplate) -> Column:
    """Break up every control string in `text`; null becomes empty."""
    mark = template.escape
    controls = "|".join(re.escape(c) for c in template.controls())
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit(mark), F.lit(mark + "0"))
    return F.regexp_replace(doubled, f"(?s)(?={controls})(.)", f"$1{mark}1")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """The text that `escape` was given."""
    mark = template.escape
    broken = F.replace(text, F.lit(mark + "1"), F.lit(""))
    lines = F.replace(broken, F.lit(mark + "2"), F.lit("\n"))
    return F.replace(lines, F.lit(mark + "0"), F.lit(mark))


def text_part(text: Column) -> Column:
    """Content that is one text."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), null.alias("ref"),
                            null.alias("units"))).cast(f"array<{PART}>")


def _flatten(parts: Column, template: ChatTemplate) -> Column:
    def visit(part: Column) -> Column:
        shown = F.when(part["type"] == "text", escape(part["text"], template))
        for kind in template.tokens_per_unit:
            shown = shown.when(part["type"] == kind, F.lit(template.placeholder(kind)))
        return shown.otherwise(F.lit(""))

    return F.array_join(F.transform(parts, visit), "")


def _attachments(parts: Column, template: ChatTemplate) -> Column:
    kinds = list(template.tokens_per_unit)
    rate = F.create_map(*[F.lit(x) for pair in template.tokens_per_unit.items() for x in pair])
    attached = F.filter(parts, lambda part: part["type"].isin(kinds))
    return F.transform(attached, lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"),
        (F.coalesce(part["units"], F.lit(1)) * rate[part["type"]]).cast("long").alias("tokens")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(),
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and parts (an array of `PART`).

    Returns conv_id, formatted (the training text), loss_spans (start from 0 and length, in
    characters of `formatted`, of each text of `trained_role`), attachments (type, ref and tokens in
    the order of their placeholders) and attachment_tokens. Turns are ordered by turn, nulls first,
    and equal turns by role and content; repeated rows are all kept. A null role or content is
    empty, and parts of unknown type are left out. Other columns are not read.
    """
    mark = template.escape
    role = F.replace(escape(F.col("role"), template), F.lit("\n"), F.lit(mark + "2"))
    rows = turns.select(
        "conv_id", "turn", F.col("role").eqNullSafe(trained_role).alias("trained"),
        F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)).alias("head"),
        F.coalesce(_flatten(F.col("parts"), template), F.lit("")).alias("content"),
        F.coalesce(_attachments(F.col("parts"), template), F.array()).alias("attached"))
    rows = rows.withColumn("size", F.length("head") + F.length("content") + len(template.turn_end))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "head", "content")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.select(
        "conv_id", F.struct(
            F.row_number().over(in_order).alias("position"), "head", "content", "trained",
            "attached",
            (F.coalesce(F.sum("size").over(before), F.lit(0)) + F.length("head")).alias("start"),
        ).alias("turn"))
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(
            t["head"], t["content"], F.lit(template.turn_end))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(
            t["start"].alias("start"), F.length(t["content"]).cast("long").alias("length"))
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]
                    ).alias("attachment_tokens"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role and text, unescaped) that a formatted text holds; placeholders stay."""
    blocks = F.split(formatted, re.escape(template.turn_start), -1)
    end = len(template.turn_end)

    def read(block: Column) -> Column:
        role = F.substring_index(block, template.role_end, 1)
        text_from = F.length(role) + len(template.role_end) + 1
        text = F.substring(block, text_from, F.length(block) - text_from + 1 - end)
        return F.struct(unescape(role, template).alias("role"),
                        unescape(text, template).alias("text"))

    return F.transform(F.slice(blocks, 2, F.size(blocks)), read)


def read_loss_text(formatted: Column, spans: Column,
                   template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")),
        template)), "")
