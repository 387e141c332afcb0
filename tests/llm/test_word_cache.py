from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoterms.llm import word_cache
from geoterms.llm.encoders import Vocabulary

TEXT_PARTS = [
    *"the ing é 日本語 😀 's 2027 ... <|endoftext|>".split(),
    *" " * 6,
    *"\n\t\xa0\u2003\x85\x00",
]
BATCHES = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_PARTS), max_size=20).map("".join),
    min_size=1,
    max_size=6,
)


@cache
def encoders(*names):
    vocabularies = [Vocabulary.read(name) for name in names]
    return word_cache.make_batch_encoder(vocabularies), [
        vocabulary.encoder() for vocabulary in vocabularies
    ]


def assert_matches_uncached_encoding(names, texts):
    cached_encoder, uncached_encoders = encoders(*names)
    for token_ids, encode in zip(
        cached_encoder(pa.array(texts, pa.string())), uncached_encoders, strict=True
    ):
        assert token_ids.to_pylist() == [encode(text or "").tolist() for text in texts]


@pytest.mark.parametrize(
    "names",
    [("byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"), ("word_bpe_49k.json",)],
)
@settings(max_examples=200, deadline=None)
@given(texts=BATCHES)
def test_batch_encoding_matches_uncached_encoding(names, texts):
    assert_matches_uncached_encoding(names, texts)


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(word_cache, "_MOST_KEPT_BYTES", 20)
    for texts in ["one two three four five six"], ["six seven", "one two"], [""]:
        assert_matches_uncached_encoding(["byte_bpe_50k.json"], texts)
