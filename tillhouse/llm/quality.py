"""Line-level quality filtering: remove lines that fail a rule, then reject documents with too much text removed.

The line rules are Spark expressions. Only the word metrics, including repeated n-grams, run in vectorised Python.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import WORD_PATTERN, Words
from tillhouse.llm.workers import annotate, let, text_or_empty, with_struct_fields

LineRule = Callable[[Column], Column]

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.5
REPEAT_WINDOW = 3
SYMBOL = r"[#*$%&|<>]"

# Labels of web page links and buttons, matched against the whole line.
MENU_ITEMS = (
    "home",
    "about( us)?",
    "contact( us)?",
    "menu",
    "search",
    "(log|sign) ?(in|out|up)",
    "(next|previous)( page| post)?",
    "read more",
    "back to top",
    "skip to (main )?content",
    "share( this| on \\w+)?",
)
# Phrases that identify a short line as boilerplate, such as a legal notice or website prompt.
NOTICES = (
    "all rights reserved",
    "copyright (©|\\(c\\)|\\d{4})",
    "(licensed|released) under",
    "privacy policy",
    "terms (of use|of service|and conditions)",
    "(uses?|accept) cookies",
    "cookie policy",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)
_SENTENCE_END = r"[.!?…][\"'”’»)\]]*+(?:\s|$)|[。！？।؟]"
_SEPARATOR = r"\s[|>»›•·](?=\s|$)"


def _count_matches(line: Column, pattern: str) -> Column:
    return F.regexp_count(line, F.lit(pattern)).cast("bigint")


def is_navigation(line: Column) -> Column:
    """Flag menu items and navigation bars (two or more separators, under 25 characters apart on average)."""
    is_nav_bar = _count_matches(line, _SEPARATOR) > F.greatest(
        F.length(line) / 25, F.lit(1)
    )
    return is_nav_bar | (
        (F.length(line) < 40) & line.rlike(rf"(?i)^\W*+({'|'.join(MENU_ITEMS)})\W*$")
    )


def is_boilerplate(line: Column) -> Column:
    """Flag lines under 200 characters that contain a boilerplate phrase. Longer lines are assumed to be prose."""
    return (F.length(line) < 200) & line.rlike(rf"(?i)\b({'|'.join(NOTICES)})")


def is_badly_punctuated(line: Column) -> Column:
    """Flag lines that have no sentence terminator or are more than 10% symbols and repeated punctuation."""
    return ~line.rlike(_SENTENCE_END) | (
        _count_matches(line, rf"{SYMBOL}|[!?](?=[!?])") * 10 > F.length(line)
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def _clean_text(text: Column, rules: Mapping[str, LineRule]) -> Column:
    def apply_rules(line: Column) -> Column:
        violations = [F.when(rule(line), name) for name, rule in rules.items()]
        first_violation = F.when(
            line.rlike(WORD_PATTERN),
            F.coalesce(*violations, F.lit(None).cast("string")),
        )
        return F.struct(line.alias("line"), first_violation.alias("fault"))

    def summarise(lines: Column) -> Column:
        removed_lines = F.filter(lines, lambda result: result["fault"].isNotNull())
        valid_lines = F.filter(lines, lambda result: result["fault"].isNull())
        lines_with_words = F.filter(
            lines["line"], lambda line: line.rlike(WORD_PATTERN)
        )
        removed_ratio = F.try_divide(
            F.length(F.array_join(removed_lines["line"], "")),
            F.length(text) - F.size(lines) + 1,
        )
        return F.struct(
            F.array_join(valid_lines["line"], "\n").alias("clean_text"),
            removed_lines["fault"].alias("line_faults"),
            F.coalesce(removed_ratio, F.lit(0.0)).alias("lost_share"),
            (F.size(lines_with_words) - F.size(F.array_distinct(lines_with_words)))
            .cast("bigint")
            .alias("n_dup_lines"),
            _count_matches(text, SYMBOL).alias("n_symbols"),
        )

    return let(F.transform(F.split(text, "\n"), apply_rules), summarise)


def _compute_word_metrics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    starts = np.flatnonzero(
        words.owners[: 1 - REPEAT_WINDOW] == words.owners[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.distinct) + words.codes[starts + offset]
        )[0]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    return [
        words.counts,
        *(
            np.bincount(words.owners, x, len(texts)).astype(np.int64)
            for x in (lengths, is_repeated)
        ),
    ]


def clean_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = MAX_LOST_SHARE,
) -> DataFrame:
    """Add ``clean_text``, the text with failing lines removed, and a ``kept`` flag. Requires no shuffle.

    ``line_faults`` lists the first rule violated by each removed line, and ``lost_share`` is the fraction of characters
    removed. Lines with no words are preserved. A document is kept unless ``lost_share`` exceeds ``max_lost_share`` or
    ``base_failed`` is true: it has under 50 words, or more than half of them are in repeated trigrams. The metrics
    ``n_words``, ``word_chars``, ``n_repeat_words``, ``n_dup_lines`` and ``n_symbols`` cover the full original text.

    Null or empty text gets 0 for every metric and is not kept. Text length is unlimited, and duplicate rows get
    identical results. Empty input produces empty output, and existing output columns are overwritten.
    """
    with_metrics = annotate(
        docs,
        _compute_word_metrics,
        "n_words bigint, word_chars bigint, n_repeat_words bigint",
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("lost_share") <= max_lost_share),
    }
    return with_struct_fields(
        with_metrics, _clean_text(text_or_empty(), rules)
    ).withColumns(flags)
