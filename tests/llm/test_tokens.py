import tracemalloc
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tillhouse.llm import tokens

# Synthetic text fragments whose normalization or pre-tokenization depends on the adjacent characters.
FRAGMENTS = [
    *"aZsİıßΣςéÄжЖ漢क़ǅ7²'.,:;!?)\"-<|> \t\n\x00\x1c\x85\xa0̸́가K　😀",
    *["Word", "word", "'S", "'ll", "e.g.", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>"],
    *" " * 15,
]
TOKENIZER_VARIANTS = {
    "none": lambda tokenizer: None,
    "keeps case": lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
    "keeps punctuation": lambda tokenizer: setattr(
        tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
    ),
    "has more tokens": lambda tokenizer: tokenizer.add_special_tokens(["Word", "e.g."]),
}


def assert_ids_match_tokenizer(path: str, *chunks: list[str]) -> None:
    encode = tokens._encoder.__wrapped__(path)
    tokenizer = Tokenizer.from_file(path)
    for texts in chunks:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, sizes = encode(pa.array(texts))
        assert sizes.tolist() == list(map(len, expected))
        assert ids.tolist() == [
            token_id for text_ids in expected for token_id in text_ids
        ]


@pytest.mark.parametrize("change", TOKENIZER_VARIANTS)
def test_per_word_encoding_matches_full_text_encoding(change, tmp_path):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_path())
    path = str(tmp_path / "rules.json")
    rng = Random(0)
    TOKENIZER_VARIANTS[change](tokenizer)
    tokenizer.save(path)
    chunks = [
        ["".join(rng.choices(FRAGMENTS, k=length)) for length in (0, 1, 4, 30, 90)]
        for _ in range(200)
    ]
    assert_ids_match_tokenizer(
        path, ["", " "], ["..."], ["İki üç Word, İ. क़."], *chunks
    )


def test_word_variants_are_deduplicated_and_encoded_in_batches(monkeypatch):
    encoded_strings = []
    original_encode = tokens._Encoder._encode

    def spy_encode(encoder, strings):
        encoded_strings.extend(strings)
        return original_encode(encoder, strings)

    monkeypatch.setattr(tokens._Encoder, "_encode", spy_encode)
    words = list(map("".join, product("bdgklmnprt", "aeiouäöüéy", "bdgklmnprt")))
    texts = [f"{word} {word.title()} {word}, {word}." for word in words]
    assert_ids_match_tokenizer(tokens.default_tokenizer_path(), texts, texts)
    assert sum(len(text.split()) for text in encoded_strings) < 1.1 * len(words)
    assert len(encoded_strings) < len(words) / 10


def test_word_cache_memory_per_entry_is_bounded():
    encode = tokens._encoder.__wrapped__(tokens.default_tokenizer_path())
    texts = pa.array([" ".join(f"w{n}" for n in range(50_000))])
    encode(pa.array(["warm up"]))
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 70 * 50_000


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    path = tokens.default_tokenizer_path()
    encode = tokens._encoder.__wrapped__(path)
    tokenizer = Tokenizer.from_file(path)
    for size in (0, 15, 15, 90, 3, 0, 40):
        text = " ".join(f"{'long' * (n % 13)}w{n * size % 50}" for n in range(size))
        assert (
            encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
