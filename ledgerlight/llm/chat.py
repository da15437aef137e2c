"""Format conversations with text, image, audio and document parts as training text.

Each turn is rendered as ``<s>role<|says|>parts</s>``, with parts separated by newlines. Attachments
become placeholders such as ``<|image_2|>``, numbered sequentially per conversation. Control tokens
in the text are escaped with a backslash after their first character, which ``unescape`` removes.
Everything is implemented with Spark SQL expressions, and the text is shuffled only once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    floor,
    format_string,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from ledgerlight.functions.columns import ColumnOrName, to_column
from ledgerlight.llm.documents import extract_span_texts, with_join_hint, sanitize_text
from ledgerlight.runtime import written

TURN_START = "<s>"
ROLE_END = "<|says|>"
TURN_END = "</s>"

# Schema of a content part. Fields missing from the input are set to null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "duration_ms": "int",
    "pages": "int",
}

# Matches what follows the opening bracket of a control token, including other templates'
# instruction markers. It also matches after existing backslashes, so escaping is always reversible.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:/?s>|\||/?INST\]))"


def escape(text: Column) -> Column:
    """Escape every control token. Text without control tokens is unchanged."""
    return regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Map each type of content part to its placeholder and token count.

    Subclass this to support another model. An attachment of unknown size counts as one unit.
    """

    bytes_per_token: int = 4
    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Return ``struct<placeholder, tokens>``. Untyped parts are text, with no placeholder."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Estimate text tokens from the byte length. Text stays inline, with no placeholder."""
        n_bytes = octet_length(sanitize_text(part["text"]))
        return self.flattened(None, ceil(n_bytes / self.bytes_per_token))

    def visit_image(self, part: Column) -> Column:
        """Count image tokens from the number of tiles needed to cover the image."""
        tiles = _count_units(part["width"], self.tile_pixels) * _count_units(
            part["height"], self.tile_pixels
        )
        return self.flattened("image", tiles * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        """Count audio tokens from the duration, rounded up to whole seconds."""
        return self.flattened(
            "audio", _count_units(part["duration_ms"], 1000) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        """Count document tokens from the number of pages."""
        return self.flattened(
            "document", _count_units(part["pages"], 1) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        """Treat any other part as a single-token attachment, preserving its position and URI."""
        return self.flattened("attachment", lit(1))

    @staticmethod
    def flattened(placeholder: str | None, tokens: Column) -> Column:
        """Build the ``struct<placeholder, tokens>`` returned by the visit methods."""
        name = lit(placeholder).cast("string")
        return struct(name.alias("placeholder"), tokens.cast("bigint").alias("tokens"))


def format_conversations(
    messages: DataFrame,
    content: str = "text",
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 1_000,
) -> DataFrame:
    """Format messages as training examples, one example per conversation.

    Expects ``conv_id``, ``turn``, ``role`` and the ``content`` column (a string or an array of
    parts). Returns ``conv_id``, ``segment``, ``offset``, ``text``, ``loss_spans`` (the text parts
    of the trained roles), ``attachments`` (type, URI, turn, span and token count per placeholder),
    ``attachment_tokens`` (their total) and ``estimated_text_tokens`` (based on byte length, plus
    four per turn for the turn markers).

    A conversation with at most ``turns_per_segment`` turns produces a single row, regardless of
    turn numbering. Longer ones may be split across rows so that no task holds the whole
    conversation. Concatenating their texts in ``segment`` order gives the full example. Placeholder
    numbering continues across segments, and spans are relative to the row's ``offset``.

    Turns are ordered by ``turn`` (nulls last), then role and content. Duplicate rows are kept. A
    null role, text, part or parts array is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Text is never truncated, other columns are ignored, and empty input gives no rows.
    """
    block = struct("conv_id", floor(col("turn") / turns_per_segment).alias("number"))
    message_cols = [
        sanitize_text("role").alias("role"),
        _parts(messages, content).alias("parts"),
    ]
    turns = messages.select(block.alias("block"), "turn", *message_cols)
    segments = with_join_hint(
        written(_assign_segments(turns, visitor, turns_per_segment))
    )

    def render_segments(how: str) -> DataFrame:
        joined = turns.join(segments, "block", how).fillna(
            0, ["segment", "earlier_placeholders"]
        )
        keyed = joined.withColumn("key", struct("block.conv_id", "segment"))
        return _render_turns(keyed, visitor, trained_roles)

    window = Window.partitionBy("key.conv_id").orderBy("key.segment")
    lengths = render_segments("inner").select("key", length("text").alias("size"))
    offsets = lengths.select(
        "key", (F.sum("size").over(window) - col("size")).alias("offset")
    )
    examples = render_segments("left")
    return (
        examples.join(with_join_hint(written(offsets)), "key", "left")
        .fillna({"offset": 0})
        .select("key.*", "offset", *examples.columns[1:])
    )


def parse_turns(text: ColumnOrName = "text") -> Column:
    """Parse formatted text into an array of ``struct<role, text>``."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, ROLE_END, 1), lit(len(TURN_START) + 1))
        content = substring_index(turn, ROLE_END, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    turns = split(to_column(text), re.escape(TURN_END))
    return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_training_targets(
    text: ColumnOrName = "text", spans: ColumnOrName = "loss_spans"
) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return transform(
        extract_span_texts(to_column(text), to_column(spans)),
        lambda part: unescape(part),
    )


def _assign_segments(
    turns: DataFrame, visitor: PartVisitor, turns_per_segment: int
) -> DataFrame:
    """Assign a ``segment`` to each block of turns, for multi-segment conversations only."""
    attachments = F.filter(
        "parts", lambda part: visitor.visit(part)["placeholder"].isNotNull()
    )
    conv_window = Window.partitionBy("block.conv_id")
    block_window = conv_window.orderBy(asc_nulls_last("block.number"))
    turns_before, placeholders_before = (
        F.sum(n).over(block_window) - col(n) for n in ("n", "shown")
    )
    segment_window = Window.partitionBy("block.conv_id", "segment")
    return (
        turns.groupBy("block")
        .agg(count("*").alias("n"), F.sum(F.size(attachments)).alias("shown"))
        .withColumn("filled", floor(turns_before / turns_per_segment))
        .withColumn("shown", placeholders_before)
        .withColumn("segment", dense_rank().over(conv_window.orderBy("filled")) - 1)
        .withColumn("is_long", F.max("segment").over(conv_window) > 0)
        .filter("is_long")
        .select(
            "block",
            "segment",
            F.min("shown").over(segment_window).alias("earlier_placeholders"),
        )
    )


def _render_turns(
    turns: DataFrame, visitor: PartVisitor, trained_roles: Sequence[str]
) -> DataFrame:
    segment_window = Window.partitionBy("key")
    position = row_number().over(
        segment_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    )
    parts = (
        turns.withColumns({"place": position, "n_parts": F.size("parts")})
        .select("*", posexplode("parts").alias("nth", "part"))
        .withColumn("visited", visitor.visit(col("part")))
        .select("*", "visited.*")
    )

    running_window = segment_window.orderBy("place", "nth")
    placeholder = col("placeholder")
    part_index = col("nth")
    header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    placeholder_number = col("earlier_placeholders") + count(placeholder).over(
        running_window
    )
    placeholder_text = format_string("<|%s_%d|>", placeholder, placeholder_number)
    escaped_text = when(placeholder.isNull(), escape(sanitize_text("part.text")))
    rendered = parts.withColumns(
        {
            "opening": when(part_index == 0, header).otherwise("\n"),
            "body": escaped_text.otherwise(placeholder_text),
            "closing": when(part_index == col("n_parts") - 1, TURN_END).otherwise(""),
        }
    )
    part_text = concat("opening", "body", "closing")
    end = F.sum(length(part_text)).over(running_window) - length("closing")
    with_spans = rendered.withColumn("end", end).withColumn(
        "start", col("end") - length("body")
    )

    def collect_ordered(value: Column, condition: Column = lit(True)) -> Column:
        entry = when(condition, struct("start", value.alias("value")))
        return sort_array(collect_list(entry))["value"]

    is_target = placeholder.isNull() & col("role").isin(*trained_roles)
    attachment = struct(
        placeholder.alias("type"), "part.uri", "turn", "start", "end", "tokens"
    )
    attachment_tokens = F.sum(when(placeholder.isNotNull(), col("tokens")).otherwise(0))
    return with_spans.groupBy("key").agg(
        array_join(collect_ordered(part_text), "").alias("text"),
        collect_ordered(struct("start", "end"), is_target).alias("loss_spans"),
        collect_ordered(attachment, placeholder.isNotNull()).alias("attachments"),
        attachment_tokens.alias("attachment_tokens"),
        (F.sum("tokens") - attachment_tokens + 4 * F.max("place")).alias(
            "estimated_text_tokens"
        ),
    )


def _count_units(size: Column, unit: int) -> Column:
    return greatest(ceil(size / unit), lit(1))


def _parts(messages: DataFrame, content: str) -> Column:
    """Normalize the content column to a non-empty array of parts with all ``PART_FIELDS``."""

    def build_part(**values: Column) -> Column:
        fields = PART_FIELDS.items()
        return struct(
            *(values.get(n, lit(None)).try_cast(dtype).alias(n) for n, dtype in fields)
        )

    content_type = messages.schema[content].dataType
    if not isinstance(content_type, ArrayType):
        return array(build_part(text=col(content)))
    input_fields = PART_FIELDS.keys() & content_type.elementType.names
    parts = transform(
        content, lambda part: build_part(**{name: part[name] for name in input_fields})
    )
    return when(F.size(content) > 0, parts).otherwise(array(build_part()))
