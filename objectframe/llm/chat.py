"""Format conversations with typed content parts for training, using only DataFrame expressions.

A visitor renders each part as text or a numbered placeholder. Running sums over the parts give the
offsets for the loss mask and the attachments. Formatting requires a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from objectframe.llm.chat_template import ChatTemplate
from objectframe.llm.content_parts import (
    ATTACHMENT_TYPES,
    AttachmentTokenCounter,
    PartVisitor,
    content_part,
)
from objectframe.llm.frames import AliasedFrame

_SECTION_KEY = ["conv_id", "section"]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    content_column: str = "text",
    tokens: PartVisitor = AttachmentTokenCounter(),
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = 256,
) -> DataFrame:
    """Format ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``content_column``.

    The content is either a string or an array of parts (``content_parts.PART_SCHEMA``), which are
    joined with newlines. Returns one row per ``conv_id`` and ``section``, with:

    - ``formatted`` and ``n_turns``: the formatted text and its turn count;
    - ``loss_spans``: the ``start`` and ``length``, in code points, of each text part from a role
      in ``loss_roles``;
    - ``attachments``: each placeholder's ``number``, ``type``, ``uri``, ``turn``, ``start`` and
      expanded token count (``tokens``);
    - ``attachment_tokens``: the total token count of the attachments.

    Each section covers ``section_turns`` consecutive turn numbers, so very long conversations are
    distributed across tasks; most only have section 0. Concatenating a conversation's sections in
    order gives its full text. Offsets and attachment numbers restart in each section.

    Null roles, texts, parts and part arrays are treated as empty. Rows with the same ``turn`` are
    all kept, ordered by role and then content. Null turns come last, in a null section, and rows
    with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    parts = _explode_parts(AliasedFrame(turns), content_column, section_turns)
    running_window = Window.partitionBy(*_SECTION_KEY).orderBy(
        "turn_place", "part_place"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    part = F.col("part")
    is_attachment = F.col("attached")

    role = template.escape(F.col("role"))
    turn_header = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
    rendered = (
        parts.withColumn(
            "attached", F.coalesce(part["type"].isin(*ATTACHMENT_TYPES), F.lit(False))
        )
        .withColumn("number", F.count_if(is_attachment).over(running_window))
        .withColumns(
            {
                "before": F.when(F.col("part_place") == 0, turn_header).otherwise("\n"),
                "body": _PartRenderer(template, F.col("number")).visit(part),
                "after": F.when(F.col("is_last"), template.turn_end).otherwise(""),
                "tokens": tokens.visit(part),
            }
        )
        .withColumn("length", F.length("body"))
    )
    tail_length = F.col("length") + F.length("after")
    with_offsets = rendered.withColumn(
        "start",
        F.sum(F.length("before") + tail_length).over(running_window) - tail_length,
    )

    fragment = F.struct("start", F.concat("before", "body", "after").alias("text"))
    is_loss_span = (
        F.col("role").isin(*loss_roles) & ~is_attachment & (F.col("length") > 0)
    )
    attachment = F.struct("number", "part.type", "part.uri", "turn", "start", "tokens")
    return with_offsets.groupBy(_SECTION_KEY).agg(
        F.array_join(_collect_sorted(fragment)["text"], "").alias("formatted"),
        F.count_if("is_last").alias("n_turns"),
        _collect_sorted(F.when(is_loss_span, F.struct("start", "length"))).alias(
            "loss_spans"
        ),
        _collect_sorted(F.when(is_attachment, attachment)).alias("attachments"),
        F.sum(F.when(is_attachment, F.col("tokens")).otherwise(0)).alias(
            "attachment_tokens"
        ),
    )


def compute_chat_digests(
    sections: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums and counts to validate ``format_chats`` output against its source.

    Returns one row per ``conv_id`` with: ``n_turns``; ``turns_sha256`` over each turn's role and
    text, both newline-terminated; ``loss_chars`` and ``loss_sha256`` for the text covered by the
    loss mask; and ``formatted_chars``.

    Sections are parsed in their current partitions, and only additional sections are shuffled to
    join section 0. SHA-256 digests cannot be merged, so each conversation's text must fit in a
    single column value.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    section_summary = F.struct(
        F.isnull("section").alias("unnumbered"),
        "section",
        F.array_join(lines, "").alias("turns"),
        template.masked_text(formatted, F.col("loss_spans")).alias("loss"),
        F.size("turns").alias("n_turns"),
        F.length(formatted).alias("formatted_chars"),
    )
    parsed = sections.withColumn("turns", template.parse(formatted))
    parsed = parsed.select(*_SECTION_KEY, F.array(section_summary).alias("read"))

    is_first_section = F.col("conv_id").isNotNull() & F.col("section").eqNullSafe(0)
    # A plain literal would be constant-folded out of the join keys, reshuffling section 0.
    target_section = F.min(F.lit(0).cast("long")).alias("section")
    extra_summaries = F.flatten(F.collect_list("read")).alias("further")
    overflow = (
        parsed.where(~is_first_section)
        .groupBy("conv_id")
        .agg(target_section, extra_summaries)
    )
    conversations = parsed.where(is_first_section).join(overflow, _SECTION_KEY, "full")
    all_summaries = F.flatten(F.array_compact(F.array("read", "further")))
    conversations = conversations.select(
        "conv_id", F.sort_array(all_summaries).alias("read")
    )

    loss_text = F.array_join("read.loss", "")
    return conversations.select(
        "conv_id",
        _sum_array_field("n_turns"),
        F.sha2(F.array_join("read.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        _sum_array_field("formatted_chars"),
    )


@dataclass(frozen=True, eq=False)
class _PartRenderer(PartVisitor):
    """Renders a content part as escaped text or an attachment placeholder."""

    template: ChatTemplate
    number: Column

    def text(self, part: Column) -> Column:
        return self.template.escape(F.coalesce(part["text"], F.lit("")))

    def image(self, part: Column) -> Column:
        return self.template.placeholder("image", self.number)

    def audio(self, part: Column) -> Column:
        return self.template.placeholder("audio", self.number)

    def document(self, part: Column) -> Column:
        return self.template.placeholder("document", self.number)


def _explode_parts(
    aliased: AliasedFrame, content_column: str, section_turns: int
) -> DataFrame:
    """Explode to one row per part, with turn and part positions. Empty turns keep one row."""
    content = aliased[content_column]
    if not isinstance(aliased.frame.select(content).schema[0].dataType, ArrayType):
        content = F.array(content_part("text", text=content))
    turns = aliased.frame.select(
        aliased["conv_id"].alias("conv_id"),
        F.floor(aliased["turn"] / section_turns).alias("section"),
        aliased["turn"].alias("turn"),
        F.coalesce(aliased["role"], F.lit("")).alias("role"),
        content.alias("parts"),
    )
    section_window = Window.partitionBy(*_SECTION_KEY).orderBy("turn", "role", "parts")
    return (
        turns.withColumn("turn_place", F.row_number().over(section_window))
        .select("*", F.posexplode_outer("parts").alias("place", "part"))
        .withColumns(
            {
                "part_place": F.coalesce("place", F.lit(0)),
                "is_last": F.expr("place IS NULL OR place = size(parts) - 1"),
            }
        )
    )


def _collect_sorted(entry: Column) -> Column:
    """Collect a group's non-null structs into an array sorted by their fields."""
    return F.sort_array(F.collect_list(entry))


def _sum_array_field(name: str) -> Column:
    return F.expr(f"aggregate(read.{name}, 0L, (total, one) -> total + one) AS {name}")
