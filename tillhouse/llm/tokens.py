"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
import string
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from tillhouse.llm.words import Words, sizes_to_offsets, concat_ranges
from tillhouse.llm.workers import map_chunks, text_or_empty

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

_IDS = pa.large_list(pa.uint32())
# Encoding objects use far more memory than their ids, so encode in small batches.
_STRINGS_PER_CALL = 256
_REMEMBERED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_PROBE_TEXT = "One word,  two\twords.\n\n 3 wörter isn't 10 !"

_WORD_END = "</w>"
_CLOSING_PUNCTUATION = '.,:;!?)"'
_CLIP_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_STEPS = (
    normalizers.Sequence(
        [
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        ]
    ),
    pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(_CLIP_RUNS), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    ),
)


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _WordCache:
    """Array-backed LFU cache of token ids for up to ``capacity`` words. Evicts down to half capacity on overflow."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array], capacity: int):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _IDS)
        self._uses = np.empty(0, np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. The words must be distinct."""
        # Build the hash table on the input words, as there are far fewer of them than cached words.
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        self._uses[hits] += 1
        indices = np.full(len(words), -1)
        indices[positions[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = np.arange(len(hits), len(words))
        new_words = words.take(misses)
        cached_ids = self._ids.take(hits)
        new_ids = self._encode(new_words)
        is_cacheable = pc.less_equal(pc.utf8_length(new_words), _MAX_CACHED_WORD_LENGTH)
        self._add(new_words.filter(is_cacheable), new_ids.filter(is_cacheable))
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _add(self, words: pa.Array, ids: pa.Array) -> None:
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, ids])
        self._uses = np.append(self._uses, np.ones(len(words), np.int64))
        if len(self._words) > self._capacity:
            retained = np.sort(
                np.argsort(self._uses, kind="stable")[
                    len(self._words) - self._capacity // 2 :
                ]
            )
            # Decay the counts so that words that are no longer frequent can be evicted.
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained] // 2,
            )


def _encode_in_batches(
    strings: pa.Array, encode: Callable[[list[str]], pa.Array]
) -> pa.Array:
    values = strings.to_numpy(zero_copy_only=False).tolist()
    parts = [
        encode(values[start : start + _STRINGS_PER_CALL])
        for start in range(0, len(values), _STRINGS_PER_CALL)
    ]
    return pa.concat_arrays([pa.array([], _IDS), *parts])


class _Encoder:
    """Text encoder. If the tokenizer drops whitespace, it encodes word by word and caches frequent words."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._by_word = (
            self._encode([_PROBE_TEXT])
            .flatten()
            .equals(self._encode(_PROBE_TEXT.split()).flatten())
        )
        self._remembered = _WordCache(self._encode_new_words, _REMEMBERED_WORDS)

    def _encode(self, strings: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _IDS)

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        return _encode_in_batches(words, self._encode)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten(self._remembered(words))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return _flatten(_encode_in_batches(texts, self._encode))
        words = Words.of(texts)
        ids, sizes = self._encode_words(words.distinct.cast(pa.large_string()))
        starts = sizes_to_offsets(sizes)[words.codes]
        sizes = sizes[words.codes]
        return ids[concat_ranges(starts, sizes)], np.bincount(
            words.owners, sizes, len(texts)
        ).astype(np.int64)


class _ClipEncoder(_Encoder):
    """Faster encoder for CLIP-style tokenizers that produces the same ids as ``_Encoder``.

    These tokenizers ignore case and split letters from punctuation, so "Word," and "word" share a cache entry. They
    also mark the last token of a run of letters, so many words can be encoded as one string and split afterwards.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_last[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        ] = True

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        steps = (tokenizer.normalizer, tokenizer.pre_tokenizer)
        return (
            all(
                step is not None and step.__getstate__() == expected.__getstate__()
                for step, expected in zip(steps, _CLIP_STEPS)
            )
            and getattr(tokenizer.model, "end_of_word_suffix", None) == _WORD_END
            and all(
                tokenizer.token_to_id(byte + _WORD_END) is not None
                for byte in pre_tokenizers.ByteLevel.alphabet()
            )
            and all(
                re.fullmatch(r"<\|\w+\|>", str(token))
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words as one string and split the ids at the end-of-word tokens.

        Every word yields at least one such token. If any yields more, as "İki" does, encode each word separately.
        """
        ids = self._encode([" ".join(words)]).flatten()
        ends = np.flatnonzero(self._is_last[ids.to_numpy()]) + 1
        if len(ends) != len(words):
            return self._encode(words)
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids)

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_indices = np.flatnonzero(is_alpha)
        other_indices = np.flatnonzero(~is_alpha)
        parts = [
            _encode_in_batches(words.take(alpha_indices), self._encode_together),
            _encode_in_batches(words.take(other_indices), self._encode),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.append(alpha_indices, other_indices), kind="stable")
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments = _split_off_punctuation(words)
        normalized = pc.if_else(
            pc.utf8_is_alpha(segments), pc.ascii_lower(segments), segments
        ).dictionary_encode()
        ids, sizes = _flatten(
            self._remembered(normalized.dictionary).take(normalized.indices)
        )
        return ids, sizes[::2] + sizes[1::2]


def _split_off_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two. The second string is the closing punctuation after an ASCII letter, or else empty.

    Other letters may be normalized to end in a combining mark, which would form one pre-token with the punctuation.
    """
    if not len(words):
        return words
    _, offset_buffer, data = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, words.offset + len(words) + 1)[
        words.offset :
    ]
    split_points = offsets[:-1] + np.maximum(
        pc.binary_length(pc.ascii_rtrim(words, _CLOSING_PUNCTUATION)).to_numpy(), 1
    )
    after_letter = np.isin(
        np.frombuffer(data, np.uint8)[split_points - 1],
        list(string.ascii_letters.encode()),
    )
    segment_offsets = np.repeat(offsets, 2)[1:]
    segment_offsets[1::2][after_letter] = split_points[after_letter]
    return pa.Array.from_buffers(
        words.type, 2 * len(words), [None, pa.py_buffer(segment_offsets), data]
    )


def _flatten(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        encoded.flatten().to_numpy().astype(ID_TYPE, copy=False),
        encoded.value_lengths().to_numpy(),
    )


@cache
def _encoder(path: str) -> _Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _ClipEncoder(tokenizer)
        if _ClipEncoder.suits(tokenizer)
        else _Encoder(tokenizer)
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split the ids into pieces of up to ``capacity`` tokens.

    ``tokenizer_path`` must point to a ``tokenizers`` file on every worker. Each output row has ``doc_id``, the
    zero-based ``piece`` index, its ``start`` offset in the document's ids, its ``length`` and its ``ids`` as
    little-endian uint32 values. A null or empty text yields one piece with only the EOS token. Each input row is a
    separate document, even if its id is null or duplicated. Other columns are dropped. Empty input gives empty output.
    """
    path = tokenizer_path or default_tokenizer_path()

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, sizes = _encoder(path)(batch["text"])
        ids = np.insert(ids, np.cumsum(sizes), eos_token_id)
        sizes = sizes + 1
        piece_counts = -(-sizes // capacity)
        doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(sizes[doc_indices] - piece_indices * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths) * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        return [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            piece_indices * capacity,
            lengths,
            packed_ids,
        ]

    output_schema = f"doc_id {docs.select('doc_id').dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return map_chunks(
        docs.select("doc_id", text_or_empty().alias("text")),
        tokenize_batch,
        output_schema,
        2 << 20,
    )
