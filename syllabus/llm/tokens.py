"""Public tokenizers, loaded once in each Python worker from the folder of their vocabulary files."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

#: Split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary for the ``tokenizers`` library, with added tokens such as the end of a text.
BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


#: ``tiktoken`` gives up on a run of about a million spaces.
_LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


class ByteTokenizer:
    """Byte-level ids of a text.

    ``tiktoken`` is several times faster than ``tokenizers`` and gives the same ids; only
    texts with a very long run of white space go to ``tokenizers``. With ``added`` the
    strings of added tokens become their ids, else they are plain text.
    """

    def __init__(self, folder: str, added: bool):
        import tiktoken

        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._file = os.path.join(folder, BYTE_FILE)
        self._added = added
        with open(self._file, encoding="utf-8") as file:
            tokens = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens=tokens)

    def encode(self, text: str) -> list[int]:
        if len(text) >= 100_000 and _LONG_SPACE.search(text):
            return _patient(self._file, self._added).encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all") if self._added else self._fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def _patient(file: str, added: bool):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = not added
    return tokenizer


@lru_cache(maxsize=4)
def byte_tokenizer(folder: str, added: bool) -> ByteTokenizer:
    return ByteTokenizer(folder, added)


@lru_cache(maxsize=2)
def piece_tokenizer(folder: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
