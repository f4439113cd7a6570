"""Pretrained tokenizers, loaded from vocabulary files and versioned by content hash."""

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches whitespace pre-tokens long enough to overflow the stack in tiktoken's regex engine.
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)(\s{100000,}(?!\S))")


@dataclass(frozen=True)
class Tokenizer:
    """A ``.tiktoken`` rank file, a ``.json`` tokenizer or a SentencePiece ``.model``.

    The file content is stored on the instance, so executors do not need a copy of the file.
    """

    file_name: str
    content: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a local file, defaulting to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix not in _COUNTER_LOADERS:
            raise ValueError(f"{file} is none of {sorted(_COUNTER_LOADERS)}")
        return cls(file.name, file.read_bytes())

    @property
    def version(self) -> str:
        """The file name and content hash, so that editing the vocabulary changes the version."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def count(self, texts: list[str]) -> list[int]:
        """Count the tokens in each text. Special tokens are neither added nor recognised."""
        return list(map(_get_token_counter(self), texts))


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    text_encoding, whitespace_encoding = (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (_BYTE_BPE_SPLIT, r"\s+")
    )

    def count(text: str) -> int:
        parts = enumerate(_LONG_WHITESPACE_PATTERN.split(text))
        return sum(
            len((whitespace_encoding if i % 2 else text_encoding).encode_ordinary(part))
            for i, part in parts
        )

    return count


def _load_huggingface_counter(content: bytes) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}


@lru_cache(maxsize=4)
def _get_token_counter(tokenizer: Tokenizer) -> Callable[[str], int]:
    return _COUNTER_LOADERS[Path(tokenizer.file_name).suffix](tokenizer.content)
