"""Published tokenizers, read from their vocabulary files and sent to the tasks that use them."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

Encoder = Callable[[str], np.ndarray]

# How byte-level BPE splits a text before it merges. Its remaining rule, that the last of several white space characters
# goes with what follows, is applied beforehand: as a look-ahead it would slow tiktoken and exhaust it on long runs.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PENULTIMATE_SPACE = re.compile(
    f"[{_WHITE_SPACE}](?=[{_WHITE_SPACE}][^{_WHITE_SPACE}])"
)
# The bytes that byte-level vocabularies write as themselves; the others are numbered from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)
_SENTENCEPIECE_SPACE = "\u2581"


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``.json`` (tokenizers), ``.tiktoken`` or ``.model`` (SentencePiece) file."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a file from ``folder``, by default the one that ``TOKENIZER_DIR`` names. Executors need no copy."""
        if Path(name).suffix not in _LOADERS:
            raise ValueError(
                f"a vocabulary file ends in one of {', '.join(_LOADERS)}, unlike {name}"
            )
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def encoder(self, *, specials_as_text: bool = False) -> Encoder:
        """A function from a text to its unsigned 32-bit ids, which adds no special tokens. Build it once per task.

        Only a ``.json`` vocabulary reads a special token's string as that token, and not with ``specials_as_text``.
        """
        if specials_as_text and self.name.endswith(".json"):
            return _load_json_encoder(self.content, specials_as_text=True)
        return _LOADERS[Path(self.name).suffix](self.content)

    def is_plain_byte_level(self) -> bool:
        """Whether this is byte-level BPE with the usual split, and no added token has to do with white space."""
        if not self.name.endswith(".json"):
            return self.name.endswith(".tiktoken")
        spec = json.loads(self.content)
        spaced = (
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
        return _is_plain_byte_level_bpe(spec) and not any(spaced)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for. A vocabulary that is neither byte-level nor SentencePiece is an error."""
        if self.name.endswith(".model"):
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return [
                (
                    bytes.fromhex(piece[3:5])
                    if processor.is_byte(number)
                    else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
                )
                for number, piece in enumerate(
                    map(processor.id_to_piece, range(processor.get_piece_size()))
                )
            ]
        if self.name.endswith(".tiktoken"):
            by_id = {rank: token for token, rank in _read_ranks(self.content).items()}
        else:
            spec = json.loads(self.content)
            if "ByteLevel" not in str(spec["pre_tokenizer"]) or spec["model"].get(
                "end_of_word_suffix"
            ):
                raise ValueError(f"the tokens of {self.name} do not stand for bytes")
            by_id = {
                number: _vocab_entry_to_bytes(entry)
                for entry, number in spec["model"]["vocab"].items()
            }
            by_id |= {
                token["id"]: token["content"].encode() for token in spec["added_tokens"]
            }
        return [by_id.get(number, b"") for number in range(max(by_id) + 1)]


def _vocab_entry_to_bytes(entry: str) -> bytes:
    return entry.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def _load_json_encoder(content: bytes, specials_as_text: bool = False) -> Encoder:
    """The ids that ``tokenizers`` gives. Plain byte-level BPE runs on tiktoken, which is five times as fast."""

    def general() -> Encoder:
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = specials_as_text
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    spec = json.loads(content)
    if not _is_plain_byte_level_bpe(spec):
        return general()
    added = [token["content"] for token in spec["added_tokens"]]
    ranks = {
        token: rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in added
    }
    fast = _build_encoder_from_ranks(
        {_vocab_entry_to_bytes(token): rank for token, rank in ranks.items()}
    )
    if specials_as_text and all(token["special"] for token in spec["added_tokens"]):
        return fast
    slow = None

    def encode(text: str) -> np.ndarray:
        nonlocal slow
        if not any(token in text for token in added):
            return fast(text)
        slow = slow or general()
        return slow(text)

    return encode


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    """Whether a tokenizer does nothing but split as byte-level BPE does, and merge in the order of its ids."""
    model = spec["model"]
    split = spec["pre_tokenizer"] or {}
    if (
        spec["normalizer"]
        or model.get("type") != "BPE"
        or split.get("type") != "ByteLevel"
    ):
        return False
    extras = (
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if split["add_prefix_space"] or not split.get("use_regex", True) or any(extras):
        return False
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged == list(range(256, 256 + len(merged)))


def _read_ranks(content: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    return _build_encoder_from_ranks(_read_ranks(content))


def _build_encoder_from_ranks(ranks: dict[bytes, int]) -> Encoder:
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> np.ndarray:
        cuts = (
            0,
            *(space.end() for space in _PENULTIMATE_SPACE.finditer(text)),
            len(text),
        )
        parts = (text[start:end] for start, end in pairwise(cuts))
        return np.concatenate(
            [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts]
        )

    return encode


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: np.array(processor.encode(text), np.uint32)


_LOADERS = {
    ".json": _load_json_encoder,
    ".tiktoken": _load_tiktoken_encoder,
    ".model": _load_sentencepiece_encoder,
}
