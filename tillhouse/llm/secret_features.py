"""Candidate detection and feature extraction for the random forest secret classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

CONTEXT_CHARS = 60

# Context keywords suggesting that a value is a credential, benign or a placeholder, respectively.
CREDENTIAL_WORDS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "key",
    "apikey",
    "credential",
    "auth",
    "bearer",
)
BENIGN_WORDS = (
    "commit",
    "revision",
    "sha",
    "md",
    "hash",
    "checksum",
    "digest",
    "etag",
    "uuid",
    "id",
    "public",
)
PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "fake",
    "test",
    "placeholder",
    "your",
    "changeme",
    "redacted",
    "xxxx",
)
# Common words in identifiers and config keys, used to measure how much of a value is natural language.
DICTIONARY = (
    *CREDENTIAL_WORDS,
    *PLACEHOLDER_WORDS,
    *"access account admin api application base buffer build cache change client config connection context".split(),
    *"controller create data database default env environment error factory false field file get handler".split(),
    *"here host index input insert length list local manager message model name none null number object".split(),
    *"option output path private provider read replace request required response server service session".split(),
    *"settings source storage store stream string system the true type update user value version write".split(),
)
# Path patterns where candidates tend to be real credentials and false positives, respectively.
SENSITIVE_PATH = re.compile(
    r"\.env|config|credential|secret|settings|deploy|prod|\.pem", re.IGNORECASE
)
BENIGN_PATH = re.compile(
    r"test|fixture|example|sample|docs?/|readme|\.lock|\.sum", re.IGNORECASE
)
# Key prefixes used by well-known services.
KEY_PREFIX = re.compile(
    r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----BEGIN"
)

_CREDENTIAL_NAME = "|".join(CREDENTIAL_WORDS)
_CANDIDATE = re.compile(
    r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*(?:-[^-]+)*-----END [A-Z ]{0,20}PRIVATE KEY-----)"
    r"|://[^\s:/@]+:([^\s/@]{4,})@"
    rf"|(?i:{_CREDENTIAL_NAME})[\"']?[ \t]*[:=][ \t]*[\"']?([^\s\"',;]{{6,}})"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|A[KS]IA)([A-Za-z0-9+/_-]{16,}={0,2})"
)
# RE2-compatible prefilter that matches every text containing a candidate, so non-matches can be skipped quickly.
CANDIDATE_PREFILTER = rf"PRIVATE KEY|://|(?i:{_CREDENTIAL_NAME})[\"']?[ \t]*[:=]|A[KS]IA|[0-9][\w+/-]{{7}}|[\w+/-]{{8}}[0-9]"

_DICTIONARY_WORD = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_CONTEXT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHAR_CLASSES = ("lower", "upper", "digit", "other")


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of private keys, URL passwords, assigned credential values and long tokens containing a digit."""
    return (match.span(match.lastindex) for match in _CANDIDATE.finditer(text))


def _get_char_class(character: str) -> str:
    if character.isdigit():
        return "digit"
    return (
        "lower" if character.islower() else "upper" if character.isupper() else "other"
    )


def extract_features(text: str, start: int, end: int, path: str) -> list[float]:
    """Compute a candidate's length, entropy, character class, transition, dictionary, path and context features."""
    value, length = text[start:end], end - start
    char_classes = list(map(_get_char_class, value))
    code_point_deltas = [ord(second) - ord(first) for first, second in pairwise(value)]
    before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    after = text[end : end + CONTEXT_CHARS].partition("\n")[0]
    words_before, words_after = (
        [word.lower() for word in _CONTEXT_WORD.findall(context)]
        for context in (before, after)
    )
    return [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(name) / length for name in _CHAR_CLASSES),
        sum(character in "0123456789abcdefABCDEF" for character in value) / length,
        sum(first != second for first, second in pairwise(char_classes)) / length,
        code_point_deltas.count(0) / length,
        code_point_deltas.count(1) / length,
        sum(map(len, _DICTIONARY_WORD.findall(value.lower()))) / length,
        any(word in value.lower() for word in PLACEHOLDER_WORDS),
        KEY_PREFIX.match(value) is not None,
        SENSITIVE_PATH.search(path) is not None,
        BENIGN_PATH.search(path) is not None,
        before.rstrip(" \t\"'").endswith(("=", ":")),
        after.startswith("@"),
        *(
            any(word in keywords for word in context_words)
            for keywords in (CREDENTIAL_WORDS, BENIGN_WORDS, PLACEHOLDER_WORDS)
            for context_words in (
                words_before[-1:],
                words_before[-4:] + words_after[:3],
            )
        ),
    ]
