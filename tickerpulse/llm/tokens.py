"""Token ids of whole texts, for byte-level vocabularies whose merges are listed in the order of their ids."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import tiktoken

# Where a byte-level vocabulary cuts texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Encodes texts to little-endian unsigned 16-bit ids, as bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        vocabulary = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
        if content["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{path} is not a byte-level vocabulary with merges in the order of their ids")
        if max(vocabulary.values()) >= 1 << 16:
            raise ValueError("ids must fit into 16 bits")
        symbols = byte_symbols()
        self.encoding = tiktoken.Encoding(
            "bytes", pat_str=WORDS, special_tokens=special,
            mergeable_ranks={bytes(symbols[c] for c in token): i for token, i in vocabulary.items()})

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of every text; a special token's name in a text gives its id."""
        return [np.array(self.encoding.encode(t, allowed_special="all"), "<u2").tobytes() for t in texts]


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a vocabulary file, loaded once per Python worker."""
    return ByteTokenizer(path)
