"""Encode text to token ids and decode it back using a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from pantrylens.llm.arrays import to_arrow_lists, lengths_to_offsets

# Pre-tokenization pattern that byte-level BPE uses to split text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# The encoder's stack usage and runtime grow with the length of an unbroken run, so long texts are encoded in chunks.
_CHUNK_SIZE = 20_000


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary from a rank file, where each line holds a token's Base64-encoded bytes and its id.

    The id after the last one is the end-of-text (EOT) token.
    """

    lines: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Read a rank file, defaulting to the byte-level vocabulary in the ``TOKENIZER_DIR`` directory.

        Only the Spark driver opens the file. Tasks receive its contents.
        """
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)).read_bytes()
        )

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.lines, self.pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, followed by the EOT token. Null is treated as empty."""
        eot_token = np.array([self._encoding.n_vocab], np.uint32)
        rows = [
            np.concatenate([*self._encoded(text or ""), eot_token])
            for text in texts.to_pylist()
        ]
        return to_arrow_lists(
            np.concatenate(rows).view(np.int32),
            lengths_to_offsets(list(map(len, rows))),
        )

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text, skipping EOT tokens."""
        return self._encoding.decode(
            [token for token in ids if token < self._encoding.n_vocab]
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.lines.splitlines())
        }
        return tiktoken.Encoding(
            "corpus", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def _encoded(self, text: str) -> list[np.ndarray]:
        """Return the token ids for each chunk of the text.

        Where possible, a chunk ends before a space between words, which leaves the tokenization unchanged.
        """
        chunks, start = [], 0
        while start < len(text):
            end = start + _CHUNK_SIZE
            if (
                end < len(text)
                and (last_space := text[start:end].rstrip().rfind(" ")) > 0
            ):
                end = start + last_space
            chunks.append(
                self._encoding.encode_to_numpy(text[start:end], disallowed_special=())
            )
            start = end
        return chunks
