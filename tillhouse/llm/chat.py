"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged into one block, delimited by a separator:

    <s>user[INST]Hello[SEP]Anyone there?[/INST]</s><s>assistant[INST]Yes.[/INST]</s>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
control string. This prevents turn injection and is fully reversible.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.workers import let, text_or_empty, with_struct_fields
from tillhouse.operators.numbering import number_rows
from tillhouse.sources.scratch import materialize

BLOCK_START, TEXT_START, TEXT_SEPARATOR, TEXT_END, BLOCK_END = CONTROL_STRINGS = (
    "<s>",
    "[INST]",
    "[SEP]",
    "[/INST]",
    "</s>",
)
TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 512

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def escape(text: Column) -> Column:
    control_pattern = "|".join(map(re.escape, CONTROL_STRINGS))
    return F.regexp_replace(text, rf"\\|(?={control_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _assign_segments(turns_df: DataFrame, turns_per_segment: int) -> DataFrame:
    """Add ``segment`` and ``n_segments`` columns. Only conversations that span multiple segments are sorted."""
    counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(counts_df.where(F.col("count") > turns_per_segment))
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_df = turns_df.join(long_ids_df, join_cond, "left_anti").selectExpr(
        "*", "0L AS segment", "1L AS n_segments"
    )
    numbered_df = number_rows(
        turns_df.join(long_ids_df, join_cond, "left_semi"),
        ["conv_id", "entry"],
        "place",
    )
    agg_exprs = [F.min("place").alias("first"), F.count("*").alias("n")]
    offsets_df = numbered_df.groupBy(F.col("conv_id").alias("long_id")).agg(*agg_exprs)
    segmented_df = numbered_df.join(materialize(offsets_df), join_cond).selectExpr(
        *turns_df.columns,
        f"(place - first) DIV {turns_per_segment}",
        f"(n - 1) DIV {turns_per_segment} + 1",
    )
    return short_df.union(segmented_df)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into blocks of ``role`` and ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block["texts"], turn["text"])
        )
        new_block = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged_blocks = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1), extended_block
        )
        return F.when(last_block["role"] == turn["role"], merged_blocks).otherwise(
            F.array_append(blocks, new_block)
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_fragments(block: Column) -> Column:
    """Render a block as ordered text fragments, flagging those included in the loss mask."""

    def make_fragment(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        header = F.concat(F.lit(BLOCK_START), escape(block["role"]), F.lit(TEXT_START))
        prefix = F.when(index == 0, header).otherwise(TEXT_SEPARATOR)
        return F.array(
            make_fragment(prefix),
            make_fragment(escape(text), block["role"] == TRAINED_ROLE),
        )

    return F.array_append(
        F.flatten(F.transform(block["texts"], render_turn)),
        make_fragment(F.lit(TEXT_END + BLOCK_END)),
    )


def _concatenate(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        end = acc["at"] + F.length(fragment["text"])
        new_spans = F.array_append(
            acc["spans"], F.struct(acc["at"].alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("at"),
            F.when(fragment["trained"], new_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    spans = F.aggregate(fragments, initial_state, accumulate_spans)["spans"]
    return F.struct(
        F.array_join(fragments["text"], "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def format_conversations(
    turns_df: DataFrame, turns_per_segment: int = SEGMENT_TURNS
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``formatted`` text and its ``loss_spans``.

    Loss spans are the end-exclusive code point ranges of the assistant's texts. Each conversation produces one row,
    unless it has more than ``turns_per_segment`` turns. It is then split into ``n_segments`` rows, to be concatenated
    in ``segment`` order, so that no task collects an unbounded group. The texts are shuffled once.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are ordered
    by turn number (nulls last), with ties broken by role and text. Duplicate rows are kept as separate turns. Texts
    are never split or truncated. Other columns are dropped, and empty input produces empty output.
    """
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    segmented_df = _assign_segments(
        turns_df.select("conv_id", entry.alias("entry")), turns_per_segment
    )
    grouped_df = segmented_df.groupBy("conv_id", "segment", "n_segments").agg(
        F.collect_list("entry").alias("entries")
    )
    fragments = F.flatten(
        F.transform(_merge_adjacent_turns(F.sort_array("entries")), _render_fragments)
    )
    return with_struct_fields(grouped_df, let(fragments, _concatenate)).drop("entries")


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text`` structs."""

    def parse_block(parts: Column) -> Column:
        texts = F.split(parts[1], re.escape(TEXT_SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(
                unescape(parts[0]).alias("role"), unescape(text).alias("text")
            ),
        )

    delimiter_pattern = f"{re.escape(TEXT_START)}|{re.escape(TEXT_END)}"
    blocks = F.array_remove(F.split(formatted, re.escape(BLOCK_START)), "")
    return F.flatten(
        F.transform(
            blocks, lambda block: let(F.split(block, delimiter_pattern), parse_block)
        )
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated without a separator."""
    parts = F.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(F.array_join(parts, ""))
