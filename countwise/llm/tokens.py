"""Token ids of whole texts, from the byte-pair vocabularies of public tokenizer files.

A vocabulary file of the ``tokenizers`` library names a split pattern and the
merges within each piece of text. Its merges are run by ``tiktoken``, which is
several times faster and gives the same ids:

* a byte-level vocabulary without a normaliser is encoded text by text;
* a lower-casing vocabulary with word ends is encoded word by word, and each
  word's ids are kept for its next use. This holds for Latin script; a text
  with any other letter or a control character goes through ``tokenizers``.

A text that holds an added token, such as an end mark, goes through ``tokenizers``
with either vocabulary, as the mark then has an id of its own. So does one with a
very long run of white space, which ``tiktoken`` cannot split.
"""

from __future__ import annotations

import array
import functools
import json
import os
import re
import sys
import unicodedata

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
# The split pattern of the byte-level vocabulary.
_BYTE_LEVEL_SPLIT = (
    rf"{_CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+"
)
# Letters and number characters up to U+017F, and the word pattern over them.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ſ"
_NUMBERS = "0-9²³¹¼-¾"
_LATIN_WORDS = re.compile(
    rf"{_CONTRACTIONS}|[{_LETTERS}]+|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+"
)
_NOT_LATIN = re.compile("[^\t-\r -~\u00a0-\u012f\u0131-\u017f]")
_LONG_SPACE = re.compile(r"\s{100000}")

# UTF-8 never holds this byte, so it can stand for the end of a word.
_WORD_END = b"\xff"

# Words kept per Python worker before the cache starts anew (about 150 MB).
CACHED_WORDS = 600_000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    values = array.array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merge_ranks(spec: dict) -> dict[bytes, int]:
    model, alphabet = spec["model"], _byte_alphabet()
    special = {token["content"] for token in spec["added_tokens"]}
    suffix = model["end_of_word_suffix"]
    ranks = {}
    for token, rank in model["vocab"].items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix)
            body = token[: -len(suffix)] if ends else token
            ranks[bytes(map(alphabet.__getitem__, body)) + _WORD_END * ends] = rank
    return ranks


class WordIds(dict):
    """Maps a word to its packed ids and encodes words it has not seen."""

    def __init__(self, encode_word):
        super().__init__()
        self._encode = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = packed(self._encode(word.encode() + _WORD_END))
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts as the ``tokenizers`` library does with the same file."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.reference = Tokenizer.from_file(path)
        self._added = [token["content"] for token in spec["added_tokens"]]
        ranks = _merge_ranks(spec)
        if spec["model"]["end_of_word_suffix"]:
            ranks[_WORD_END] = len(spec["model"]["vocab"])
            words = tiktoken.Encoding("words", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
            self._ids = WordIds(words._core_bpe.encode_single_piece)
            self._encode = self._encode_words
        else:
            self._texts = tiktoken.Encoding(
                "texts", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
            )
            self._encode = self._encode_text

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``, packed; null counts as empty."""
        if not text:
            return b""
        if any(token in text for token in self._added):
            return self._encode_slowly(text)
        if len(text) >= 100_000 and _LONG_SPACE.search(text):
            return self._encode_slowly(text)
        return self._encode(text)

    def _encode_slowly(self, text: str) -> bytes:
        return packed(self.reference.encode(text, add_special_tokens=False).ids)

    def _encode_text(self, text: str) -> bytes:
        return packed(self._texts.encode_ordinary(text))

    def _encode_words(self, text: str) -> bytes:
        if _NOT_LATIN.search(text):
            return self._encode_slowly(text)
        words = _LATIN_WORDS.findall(unicodedata.normalize("NFC", text).lower())
        return b"".join(map(self._ids.__getitem__, words))


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a vocabulary file, loaded once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
