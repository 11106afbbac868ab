"""Encode full texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import re
import struct

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventpulse.llm.batches import to_binary_array, flatten_bytes

ID_BYTES = 4

_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 48
# Latin-1 letters never compose with one another, and their casing is stable across Unicode versions.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&()*,-./:;?'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")
_PROBE_TEXT = (
    " It's\tTWO  Words,\n\nor 12 3 . . more., Thequickbrownfoxjumpsoverthelazydog.\r\n"
    f"Größe? {_LETTERS}{_PUNCTUATION}"
)


def pack_ids(ids: list[int]) -> bytes:
    """Pack ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder(dict):
    """Encodes texts without special tokens, truncation or padding, caching ids per word.

    Two fast paths save most of the work. Each is enabled only if it matches the tokenizer's output
    on a probe text. If the tokenizer discards whitespace, a text's ids are the concatenated ids of
    its words, so each distinct word is encoded once. If it only lower-cases a word of Latin-1
    letters and splits off trailing punctuation, the word is passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._spellings = self._model_spellings()
        probe_ids = [self._encode(word) for word in _PROBE_TEXT.split()]
        self._by_word = b"".join(probe_ids) == self._encode(_PROBE_TEXT)
        self._by_model = True
        if probe_ids != [self[word] for word in _PROBE_TEXT.split()]:
            self._by_model = False
            self.clear()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return pa.array(map(self._encode, texts.to_pylist()), pa.binary())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(list(map(self.__getitem__, distinct_words)), pa.binary())
        ids, offsets = flatten_bytes(encoded.take(words.indices))
        return to_binary_array(ids, offsets[word_lists.offsets.to_numpy()])

    def __missing__(self, word: str) -> bytes:
        match = self._by_model and _PLAIN_WORD_PATTERN.fullmatch(word)
        if not match:
            ids = self._encode(word)
        elif (normalized := match[1].lower()) != word:
            # Case and punctuation variants are cheap to rebuild, so save cache space by not storing them.
            return self[normalized] + self[match[2]]
        else:
            model_input = word if word.isascii() else word.translate(self._spellings)
            ids = pack_ids([token.id for token in self._tokenize(model_input)])
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _model_spellings(self) -> dict[int, str]:
        """Map each letter to its pre-tokenized form, since the model may be byte-level."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return {
            ord(letter): "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
            for letter in _LETTERS
            if pre_tokenizer is not None
        }
