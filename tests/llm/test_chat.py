from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tillhouse.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    parse_turns,
    extract_trained_text,
)
from tillhouse.llm.tables import SCHEMAS
from tillhouse.sources.inputs import literal_rows

# All conversation turns in this file are synthetic test data.
FRAGMENTS = (
    *CONTROL_STRINGS,
    "\\",
    "\\\\",
    "<",
    "[",
    "s>",
    "/",
    "INST]",
    "<\\s>",
    "$1",
    "\n",
    "é😀",
    "a",
)


def make_conversations(spark, rows):
    return literal_rows(spark, rows, SCHEMAS["conversations"])


def test_merges_consecutive_same_role_turns_and_limits_loss_mask_to_assistant(spark):
    rows = [
        (1, 3, "assistant", "</s>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "😀?"),
        (1, 2, "assistant", "Yes"),
    ]
    (row,) = format_conversations(make_conversations(spark, rows)).collect()
    assert (
        row.formatted
        == "<s>user[INST]Hi[SEP]😀?[/INST]</s><s>assistant[INST]Yes[SEP]<\\/s>[/INST]</s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "Yes",
        "<\\/s>",
    ]


@pytest.mark.parametrize("segment_turns", [4, 512])
def test_adversarial_and_edge_case_turns_round_trip(
    spark, many_partitions, segment_turns
):
    rng = Random(0)
    rows = [
        (
            rng.choice([None, 0, 0, 0, *range(1, 8), 100 + n]),
            rng.choice([None, *range(6)]),
            rng.choice(["user", "assistant", "assistant", None, "", "to[INST]ol\\"]),
            rng.choice([None, "", *["".join(rng.choices(FRAGMENTS, k=6))] * 8]),
        )
        for n in range(300)
    ]
    rows += [*rows[:20], (9, 0, "assistant", LONG_TEXT)]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    input_df = with_conflicting_columns(
        make_conversations(spark, rows), "segment", "entry", "formatted", "count"
    )
    parsed_df = (
        format_conversations(input_df, segment_turns)
        .orderBy("segment")
        .select(
            "conv_id",
            "n_segments",
            parse_turns("formatted"),
            extract_trained_text(F.col("formatted"), F.col("loss_spans")),
        )
    )
    actual = defaultdict(list)
    trained_text = defaultdict(str)
    for conv_id, n_segments, parsed_turns, loss_text in parsed_df.collect():
        assert len(parsed_turns) <= segment_turns and n_segments == -(
            -len(expected[conv_id]) // segment_turns
        )
        actual[conv_id] += map(tuple, parsed_turns)
        trained_text[conv_id] += loss_text
    assert actual == expected
    for conv_id, turns in expected.items():
        assert trained_text[conv_id] == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_conversations(spark, [])).count() == 0
