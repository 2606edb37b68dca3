"""PII detection for plain or obfuscated email addresses, IP addresses, card numbers and phone numbers.

Detection runs on both the original and the normalised text. Spans found in the normalised text are mapped back to
source offsets so that they can be displayed or redacted in the original.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillhouse.llm.deobfuscation import disguise_cue, normalize
from tillhouse.llm.redaction import redact
from tillhouse.llm.workers import annotate

Span = tuple[str, int, int]


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Pattern and validator for each kind of PII. The lookbehinds do not affect the matches: they only stop the engine
# from retrying at every position in a long run of letters or digits.
DETECTORS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda found: True,
    ),
    "ip": (regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
}
KINDS = tuple(DETECTORS)


def _detect_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, is_valid) in DETECTORS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, is_obfuscated)`` for each PII match, sorted by kind and then by position."""
    plain_spans = set(_detect_spans(text))
    normalized = normalize(text)
    spans = set(plain_spans)
    if normalized.text != text:
        spans |= {
            (kind, *normalized.source_span(start, end))
            for kind, start, end in _detect_spans(normalized.text)
        }
    return [
        (*span, span not in plain_spans)
        for span in sorted(spans, key=lambda span: (KINDS.index(span[0]), span))
    ]


def _scan_texts(texts: pa.Array) -> list[list]:
    spans: list[list] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, disguise_cue()).to_numpy(zero_copy_only=False)
    ):
        spans[row] = find_spans(texts[row].as_py())
    return [spans]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data``, an array of PII spans with ``kind``, ``start``, ``end`` and a ``disguised`` flag.

    Offsets are code points into the full original text, end exclusive. Requires no shuffle and runs in time linear in
    the text length. Null or empty text has no spans, and duplicate rows get identical spans. Empty input produces
    empty output, and an existing ``personal_data`` column is overwritten.
    """
    schema = "personal_data array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    return annotate(docs, _scan_texts, schema)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Run ``find_personal_data`` and replace each match in ``text`` with a placeholder such as ``[EMAIL]``."""
    return find_personal_data(docs).withColumn("text", redact("text", "personal_data"))
