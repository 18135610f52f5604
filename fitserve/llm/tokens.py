"""Token ids of whole texts by a byte-level BPE tokenizer, remembered word by word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this family.
_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_of_symbol() -> dict[str, int]:
    """The bytes behind a byte-level vocabulary's symbols: visible Latin-1 characters stand
    for themselves, the other bytes for the code points from 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return ({chr(byte): byte for byte in visible}
            | {chr(256 + place): byte for place, byte in enumerate(hidden)})


# The pattern above runs out of stack on some hundred thousand white-space characters in a row.
_LONG_SPACE = re.compile(r"\s{100000}")


class _OtherSpacing(Exception):
    """A space is not simply between two words."""


class _Words(dict):
    """The ids of each word with the space before it, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _OtherSpacing
        ids = self[word] = self._encode(" " + word)
        return ids


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Reads a ``tokenizers`` file whose ids follow the order of its merges; the ids equal
    ``Tokenizer.encode(text, add_special_tokens=False).ids``. A token never reaches over a
    space between two words, so a word is encoded once and then looked up; the memory is
    bounded by ``max_words`` (it starts anew when full). Texts with other spacing are
    encoded as a whole.
    """

    def __init__(self, path: str, max_words: int = 600_000, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        added = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self._special = [] if special_as_text else sorted(added)
        byte_of = _byte_of_symbol()
        self._merges = tiktoken.Encoding(
            "words", pat_str=_WORDS, special_tokens={},
            mergeable_ranks={bytes(byte_of[symbol] for symbol in token): token_id
                             for token, token_id in self.tokenizer.get_vocab().items()
                             if token not in added})
        self._max_words = max_words
        self._known = _Words(self._whole)

    def _whole(self, text: str) -> bytes:
        if _LONG_SPACE.search(text):
            return self._plain(text)
        return array("I", self._merges.encode_ordinary(text)).tobytes()

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self._special):
            return self._plain(text)
        first, *words = text.split(" ")
        if not words or not first or first[-1].isspace():
            return self._whole(text)
        if len(self._known) > self._max_words:
            self._known.clear()
        try:
            return self._whole(first) + b"".join(map(self._known.__getitem__, words))
        except _OtherSpacing:
            return self._whole(text)

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
