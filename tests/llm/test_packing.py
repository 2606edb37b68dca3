import os
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.packing import assemble_sequences, pack
from tillhouse.llm.tokens import ID_TYPE, tokenize_and_split
from tillhouse.sources.inputs import literal_rows

CAPACITY = 100
RANDOM = Random(0)
LENGTHS = {
    "mixed": [
        min(int(RANDOM.lognormvariate(3.3, 0.8)) + 1, CAPACITY) for _ in range(3_000)
    ],
    "a hot length": [1] * 2_000 + [RANDOM.randint(1, CAPACITY) for _ in range(1_000)],
    "just over a third": [34] * 1_001,
    "only openers": [51, 100, 99],
}


def best_fit_decreasing(lengths: list[int]) -> int:
    remaining_capacities: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(CAPACITY - length)
    return len(remaining_capacities)


def count_sequences(rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    end_offsets: dict[int, int] = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def make_pieces(spark, lengths):
    return literal_rows(spark, [(length,) for length in lengths], "length bigint")


@pytest.mark.parametrize("name", LENGTHS)
def test_multi_sweep_packing_efficiency_is_close_to_best_fit_decreasing(
    spark, many_partitions, name
):
    rows = pack(make_pieces(spark, LENGTHS[name]), CAPACITY, sweep_rows=500).collect()
    assert Counter(row.length for row in rows) == Counter(LENGTHS[name])
    assert count_sequences(rows, CAPACITY) <= 1.005 * best_fit_decreasing(LENGTHS[name])


def test_assigns_best_fit_sequence_and_prioritizes_longer_pieces(spark):
    rows = pack(
        make_pieces(spark, [60, 70, 80, 29, 28, 20]), CAPACITY, sweep_rows=2
    ).collect()
    length_groups = {
        frozenset(r.length for r in rows if r.sequence_id == row.sequence_id)
        for row in rows
    }
    assert length_groups == {frozenset(pair) for pair in [(70, 29), (60, 28), (80, 20)]}


def test_invalid_lengths_get_null_offsets(spark):
    rows = pack(
        with_conflicting_columns(
            make_pieces(spark, [None, 0, -3, 101, 7]), "offset", "Sequence_Id"
        ),
        CAPACITY,
    ).collect()
    assert {row.length: row.offset for row in rows} == {
        None: None,
        0: None,
        -3: None,
        101: None,
        7: 0,
    }
    assert all(row.id == row["a.b"] == "mine" for row in rows)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(odd, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        ]
        expected += [
            (doc_id, start // 2048, start, len(piece), piece) for start, piece in pieces
        ]
    rows = tokenize_and_split(
        with_conflicting_columns(odd, "piece", "length"), path
    ).collect()
    assert [
        (*row[:4], np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows
    ] == expected


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = make_documents(
        spark,
        [generate_text(n, n) for n in range(1, 40)] + [None, "a " * 63, "a " * 64],
    )
    packed_df = pack(tokenize_and_split(docs, capacity=64), 64)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(rows, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    boundary_cases = sorted(
        (row.doc_id, row.length) for row in rows if row.doc_id >= 39
    )
    assert boundary_cases == [(39, 1), (40, 64), (41, 1), (41, 64)]


def test_empty_input_returns_no_rows(nothing):
    assert pack(tokenize_and_split(nothing)).count() == 0
