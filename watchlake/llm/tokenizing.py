"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization pattern without its lookahead, which would need a slow backtracking engine.
# The lookahead splits off the last character of a whitespace run, so texts are split there beforehand instead.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BEFORE_LAST_SPACE = re.compile(
    f"[{_WHITESPACE_CHARS}](?=[{_WHITESPACE_CHARS}][^{_WHITESPACE_CHARS}])"
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `path`, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("pass a tokenizer file or set TOKENIZER_DIR")
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return file.read()


class Encoder:
    """Text encoder matching `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Plain byte-level BPE tokenizers use `tiktoken`, which produces the same ids several times faster.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._definition = definition
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        ranks = _byte_ranks(config)
        self._byte_bpe = ranks and Encoding(
            "byte-bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        if not self._byte_bpe or any(token in text for token in self._added_tokens):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
            )
        boundaries = [
            0,
            *(match.end() for match in _BEFORE_LAST_SPACE.finditer(text)),
            len(text),
        ]
        segments = (text[start:stop] for start, stop in pairwise(boundaries))
        return np.concatenate(
            [
                self._byte_bpe.encode_to_numpy(segment, disallowed_special=())
                for segment in segments
            ]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if any(
        [
            *unsupported_options,
            config.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
    ):
        return None
    if pre_tokenizer.get("type") != "ByteLevel" or "merges" not in model:
        return None
    # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    codepoint_to_byte = dict(zip(visible_bytes, visible_bytes)) | dict(
        enumerate(sorted({*range(256)} - {*visible_bytes}), 256)
    )
    base_tokens = list(map(chr, codepoint_to_byte))
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= {*base_tokens, *merged_tokens} or any(
        vocab[prev] >= vocab[curr] for prev, curr in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in base_tokens + merged_tokens
    }
