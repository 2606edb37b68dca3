"""Transducers that deobfuscate text while tracking each character's offsets in the source."""

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Cyrillic, Greek and punctuation homoglyphs, followed by their ASCII equivalents in the same order.
LOOKALIKES = (
    "аеіјорсѕухАВЕІЈКМНОРСЅТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "。·−",
    "aeijopcsyxABEIJKMHOPCSTX" "aikvopuABEZHIKMNOPTYX" "..-",
)

_DIGIT_WORD = "|".join(DIGIT_WORDS)
_BRACKETED = r"[\[({<] ?(?:%s) ?[\])}>]"
_DOT = rf" ?{_BRACKETED % r'dot|[.]'} ?| dot "
_AT = rf" ?{_BRACKETED % 'at|@'} ?| @ (?=[a-z0-9-]++[.][a-z])| (?:at|@) (?=[a-z0-9.-]++(?:{_DOT})[a-z])"


@dataclass(frozen=True)
class Aligned:
    """Text with source offsets: character ``i`` maps to ``source[starts[i]:ends[i]]``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, source: str) -> "Aligned":
        return cls(source, np.arange(len(source)), np.arange(1, len(source) + 1))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


@dataclass(frozen=True)
class Transducer:
    """A regex substitution that maps every replacement character to the source span of the whole match."""

    pattern: regex.Pattern
    replace: Callable[[regex.Match], str]

    def __call__(self, aligned: Aligned) -> Aligned:
        text_parts, starts, ends, last_end = [], [], [], 0
        for match in self.pattern.finditer(aligned.text):
            unmatched = slice(last_end, match.start())
            replacement = self.replace(match)
            start, end = aligned.source_span(*match.span())
            text_parts += [aligned.text[unmatched], replacement]
            starts += [aligned.starts[unmatched], np.full(len(replacement), start)]
            ends += [aligned.ends[unmatched], np.full(len(replacement), end)]
            last_end = match.end()
        if not text_parts:
            return aligned
        return Aligned(
            "".join([*text_parts, aligned.text[last_end:]]),
            np.concatenate([*starts, aligned.starts[last_end:]]),
            np.concatenate([*ends, aligned.ends[last_end:]]),
        )


@cache
def homoglyphs() -> dict[str, str]:
    """Map lookalikes, Unicode digits, dashes, and fullwidth or styled forms to ASCII, and invisible characters to ''."""
    to_ascii = {}
    for char in map(chr, range(128, sys.maxunicode + 1)):
        category = unicodedata.category(char)
        if category == "Nd":
            to_ascii[char] = str(unicodedata.digit(char))
        elif category in ("Cf", "Pd"):
            to_ascii[char] = "" if category == "Cf" else "-"
        elif (
            category not in ("Cn", "Co", "Lo")
            and len(normalized := unicodedata.normalize("NFKC", char)) == 1
        ):
            if normalized.isascii():
                to_ascii[char] = normalized
    return to_ascii | dict(zip(*LOOKALIKES, strict=True))


def _homoglyph_class() -> str:
    code_points = np.array(sorted(map(ord, homoglyphs())))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"


@cache
def disguise_cue() -> str:
    """Return a cheap, RE2-compatible prefilter pattern that matches in any text a transducer would change."""
    return rf"{_homoglyph_class()}|[0-9@]|(?i:\b(?:{_DIGIT_WORD}|dot)\b|{_BRACKETED % 'at|[.]'})"


@cache
def _transducers() -> list[Transducer]:
    def compile_rule(
        pattern: str, replace_fn: Callable[[regex.Match], str]
    ) -> Transducer:
        return Transducer(
            regex.compile(pattern, regex.IGNORECASE | regex.ASCII), replace_fn
        )

    # Also consume the space or hyphen between a spelled-out digit and an adjacent digit.
    digit_word_pattern = (
        rf"(?:(?<=[0-9])[ -])?\b({_DIGIT_WORD})\b(?:[ -](?=[0-9]|(?:{_DIGIT_WORD})\b))?"
    )
    return [
        Transducer(
            regex.compile(rf"[^\x00-\x7F](?<={_homoglyph_class()})"),
            lambda match: homoglyphs()[match[0]],
        ),
        compile_rule(rf"(?<=[a-z0-9])(?:{_AT})(?=[a-z0-9])", lambda match: "@"),
        compile_rule(rf"(?<=[a-z0-9])(?:{_DOT})(?=[a-z0-9])", lambda match: "."),
        compile_rule(
            digit_word_pattern, lambda match: str(DIGIT_WORDS.index(match[1].lower()))
        ),
        compile_rule(r"\bplus ?(?=[0-9])", lambda match: "+"),
    ]


def normalize(source: str) -> Aligned:
    """Normalize homoglyphs, then obfuscated "at" and "dot", then spelled-out digits and "plus".

    A bare "at" is common in prose, so it is only replaced when the following domain contains an obfuscated dot.
    """
    aligned = Aligned.of(source)
    for transducer in _transducers():
        aligned = transducer(aligned)
    return aligned
