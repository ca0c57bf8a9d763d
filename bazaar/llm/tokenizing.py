"""Token ids of texts by the files of public tokenizers."""

from __future__ import annotations

import base64
import functools

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# From so many letters on, a text goes to the library that copes with endless runs of white space.
LONG = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Bytes that are a visible letter stand for themselves, the others take letters from U+0100 on.
    """
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unseen = [byte for byte in range(256) if byte not in seen]
    return {chr(byte): byte for byte in seen} | {chr(256 + k): byte for k, byte in enumerate(unseen)}


class ByteCoder:
    """A byte-level BPE tokenizer from its JSON file.

    With ``added``, the tokens that were added to the vocabulary (such as that for a text's end) are
    recognised inside texts; without, their names are plain text.  ``tiktoken`` gives the same ids
    as ``tokenizers`` in a third of the time, but knows no added tokens and fails on very long runs
    of white space, so texts that may hold either go to ``tokenizers``.
    """

    def __init__(self, path: str, added: bool):
        self.complete = Tokenizer.from_file(path)
        self.complete.encode_special_tokens = not added
        self.names = {token.content: id for id, token in self.complete.get_added_tokens_decoder().items()}
        letters = byte_letters()
        words = self.complete.get_vocab(with_added_tokens=False).items()
        ranks = {bytes(letters[c] for c in word): id for word, id in words if word not in self.names}
        self.tokens = {id: token for token, id in ranks.items()} | {id: name.encode() for name, id in self.names.items()}
        self.plain = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.marks = list(self.names) if added else []

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= LONG or any(mark in text for mark in self.marks):
            return np.array(self.complete.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.plain.encode_to_numpy(text, disallowed_special=())


@functools.lru_cache(maxsize=4)
def byte_coder(path: str, added: bool = True) -> ByteCoder:
    """The coder of a file; a Python worker keeps it for its next tasks."""
    return ByteCoder(path, added)
