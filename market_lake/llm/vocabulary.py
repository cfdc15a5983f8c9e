"""A tokenizer file of the ``tokenizers`` library, as tasks use it: mostly word by word."""

import os
import re
import string
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(
    f"([{_LETTERS}]+)([{re.escape(string.punctuation)}]{{0,4}})"
)
_PROBE_TEXT = " It's  one\ttwo,\r\nthree\x0b4\x0c. "


def read_tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's JSON, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Only the process that starts a job reads the file; tasks get its content.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


class Vocabulary:
    """Encodes without added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge = self.tokenizer.model.tokenize
        self._encode_marks = lru_cache(4096)(partial(_encode, self.tokenizer))
        self._spelling = {
            ord(letter): self._as_model_input(letter) for letter in _LETTERS
        }
        self._shortcut = self._plain_words_agree()

    def encode(self, text: str) -> list[int]:
        return _encode(self.tokenizer, text)

    def encode_word(self, word: str) -> list[int]:
        """The same as ``encode``, but faster for Latin letters with or without punctuation after them.

        Normalising and splitting cost several times more than merging, and such a word needs only its
        letters respelled one by one.
        """
        plain = self._shortcut and _PLAIN_WORD_PATTERN.fullmatch(word)
        return self._encode_plain(*plain.groups()) if plain else self.encode(word)

    def encode_words(self, words: list[str]) -> pa.ListArray:
        return pa.array(map(self.encode_word, words), pa.list_(pa.int32()))

    def works_word_by_word(self) -> bool:
        """Whether white space only separates words, instead of being encoded with them."""
        return self.encode(_PROBE_TEXT) == list(
            chain.from_iterable(map(self.encode, _PROBE_TEXT.split()))
        )

    def piece_table(self) -> pa.RecordBatch:
        """Every ``id`` with its ``piece``, added tokens included."""
        ids = sorted(set(self.tokenizer.get_vocab().values()))
        pieces = list(map(self.tokenizer.id_to_token, ids))
        return pa.record_batch({"id": pa.array(ids, pa.int32()), "piece": pieces})

    def _as_model_input(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if splitter is None
            else "".join(part for part, _ in splitter.pre_tokenize_str(text))
        )

    def _encode_plain(self, letters: str, marks: str) -> list[int]:
        merged = self._merge(letters.translate(self._spelling))
        return [token.id for token in merged] + self._encode_marks(marks)

    def _plain_words_agree(self) -> bool:
        """Whether the shortcut gives the right ids on probes, and no added token is in its way."""
        added = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        return not any(
            _PLAIN_WORD_PATTERN.fullmatch("a" + token) for token in added
        ) and all(
            self._encode_plain(letters, marks) == self.encode(letters + marks)
            for letters in (_LETTERS, "The", "a")
            for marks in ("", "...", *string.punctuation)
        )
