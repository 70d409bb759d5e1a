"""Token ids of texts under a byte-level BPE vocabulary.

The vocabulary file is read once where the job is planned and travels with the
tasks, so executors need no copy of it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

END_OF_TEXT = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
SEPARATOR = 0

# The characters that \s matches in the split pattern; a run of them before a word is one piece, its last one aside.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{10000,}}(?=[{_SPACE}][^{_SPACE}])")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The ranked vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def _ids(vocabulary: bytes, text: str | None) -> Iterator[np.ndarray]:
    """Ids of a text, in parts: the split pattern cannot step back over a very long run of white space."""
    text, start = text or "", 0
    for run in _LONG_SPACE.finditer(text):
        yield encoder(vocabulary).encode_to_numpy(text[start : run.end()], allowed_special="all")
        start = run.end()
    yield encoder(vocabulary).encode_to_numpy(text[start:], allowed_special="all")


def document_ids(vocabulary: bytes, text: str | None) -> np.ndarray:
    """Ids of a text (NULL: empty) and then one ``SEPARATOR``, as little-endian unsigned 32-bit numbers."""
    return np.concatenate([*_ids(vocabulary, text), [SEPARATOR]]).astype("<u4")


def number_of_ids(vocabulary: bytes, text: str | None) -> int:
    """The length of :func:`document_ids`."""
    return sum(map(len, _ids(vocabulary, text))) + 1
