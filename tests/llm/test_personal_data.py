import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    with_conflicting_columns,
)
from tillhouse.llm.deobfuscation import disguise_cue, normalize
from tillhouse.llm.personal_data import (
    find_personal_data,
    find_spans,
    redact_personal_data,
)

# All identifiers in this file are synthetic test data.
OBFUSCATED_CASES = [
    ("email", "ann.lee [at] mail (dot) example [.] org"),
    ("email", "ann dot lee at example DOT org"),
    ("email", "аnn＠exаmple.оrg"),
    ("email", "an​n @ example.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot 2 dot one seven"),
    ("card", "４１１１ ١١١١ 1111‑1111"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("phone", "plus one (202) five five five-0143"),
]
FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "0",
    "7",
    "25",
    "256",
    "x.y",
    "1.2",
    "4111111111111111",
]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_spans(text: str) -> list[tuple]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    assert [span[:3] for span in find_spans(text) if not span[3]] == reference_spans(
        text
    )


def test_detects_adjacent_email_addresses():
    assert [span[:3] for span in find_spans("a@b.c_d@e.f")] == [
        ("email", 0, 5),
        ("email", 5, 11),
    ]


@pytest.mark.parametrize(("kind", "identifier"), OBFUSCATED_CASES)
def test_obfuscated_identifier_maps_to_original_offsets(kind, identifier):
    text = f"😀 ｗrite one­ to: {identifier}, or not"
    ((detected_kind, start, end, is_obfuscated),) = find_spans(text)
    assert (detected_kind, text[start:end], is_obfuscated) == (kind, identifier, True)
    assert pc.match_substring_regex(pa.array([identifier]), disguise_cue())[0].as_py()


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at one or two.",
        "A dot at the end",
        "Привет, мир. Это тест",
        "version 1.2.3 plus 4",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1(", "a at ", "one ", "a."]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    normalize("")
    start_time = time.process_time()
    find_spans(f"@ {unit * 100_000}")
    assert time.process_time() - start_time < 20


def test_redacts_identifiers_across_full_text(spark):
    texts = [
        f"{LONG_TEXT} ann (at) example.org",
        "é a@192.0.2.1 and +1 (202) 555-0143.",
    ]
    rows = redact_personal_data(make_documents(spark, texts)).collect()
    assert [row.text for row in rows] == [
        f"{LONG_TEXT} [EMAIL]",
        "é [EMAIL] and [PHONE].",
    ]


def test_edge_case_rows_are_unchanged(odd, nothing):
    rows = redact_personal_data(
        with_conflicting_columns(odd, "personal_data")
    ).collect()
    assert [(*tuple(row)[:5], row.personal_data) for row in rows] == [
        (*row, []) for row in EDGE_CASE_ROWS
    ]
    assert find_personal_data(nothing).count() == 0
