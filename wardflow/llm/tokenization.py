"""Tokenize text into token ids using a pretrained ``tokenizers`` tokenizer."""

from array import array
from itertools import islice
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardflow.llm.arrays import lengths_to_offsets
from wardflow.llm.text import Tokens, from_bytes, get_utf8_buffers

# Eviction threshold for the per-task word cache. Each entry takes about 150 bytes.
_REMEMBERED_WORDS = 600_000
# Exclusive upper bound of the code points in Unicode's main Latin blocks.
_END_OF_LATIN = 0x250


class Encoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    With ``by_word``, each distinct word is encoded only once, which is several times faster. This
    is only valid for tokenizers that discard whitespace and tokenize each word independently.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._words = _WordEncoder(self._tokenizer) if by_word else None

    def largest_id(self) -> int:
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count, including ``end_id``."""
        if self._words:
            ids, offsets = self._words.encode(texts)
        else:
            ids, offsets = _unpack_token_ids(
                [_encode_to_bytes(self._tokenizer, text) for text in texts.to_pylist()]
            )
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1


class _WordEncoder:
    """Caches token ids per word, with two optimizations enabled by probing the tokenizer.

    Punctuation that the tokenizer would split off anyway is separated first, so "word" and "word,"
    share a cache entry. Alphabetic words that only need per-character normalization are passed
    directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known: dict[str, bytes] = {}
        if self._pieces(" one\n\ntwo  3") != sum(
            map(self._pieces, ["one", "two", "3"]), []
        ):
            raise ValueError(
                "this tokenizer encodes white space, so it can't work word by word"
            )

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        punct_chars = (
            char for char in punctuation if char not in "".join(added_tokens)
        )
        split_chars = [
            c
            for c in punct_chars
            if self._pieces(f"ab{c}s") == self._pieces(f"ab {c}s")
        ]
        self._is_parted = np.isin(np.arange(256), list(map(ord, split_chars)))

        letters = (
            []
            if any(map(str.isalpha, added_tokens))
            else map(chr, range(_END_OF_LATIN))
        )
        normalized = {
            letter: "".join(self._pieces(letter))
            for letter in letters
            if letter.isalpha()
        }
        char_map = {
            letter: replacement
            for letter, replacement in normalized.items()
            if self._pieces(f"a{letter * 2}a") == [f"a{replacement * 2}a"]
        }
        self._letters = frozenset(char_map)
        self._spellings = str.maketrans(char_map)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Tokens.words(self._with_marks_parted(texts))
        if len(self._known) > _REMEMBERED_WORDS:
            # Keep the oldest entries, since frequent words tend to be seen first.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS // 2))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        packed_ids = [self._known.get(word) or self._learn(word) for word in vocabulary]
        return words.expanded(*_unpack_token_ids(packed_ids))

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the inputs for the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [p for p, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _with_marks_parted(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_utf8_buffers(texts)
        split_indices = 1 + np.flatnonzero(self._is_parted[data[1:]])
        split_indices = split_indices[
            np.isin(data[split_indices - 1], list(ascii_letters.encode()))
        ]
        spaced_data = np.insert(data, split_indices, ord(" "))
        return from_bytes(
            spaced_data, offsets + split_indices.searchsorted(offsets), pa.string()
        )

    def _learn(self, word: str) -> bytes:
        if self._letters.issuperset(word):
            tokens = self._model.tokenize(word.translate(self._spellings))
            packed_ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            packed_ids = _encode_to_bytes(self._tokenizer, word)
        self._known[word] = packed_ids
        return packed_ids


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _unpack_token_ids(packed_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    byte_lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
    return np.frombuffer(b"".join(packed_ids), np.uint32), lengths_to_offsets(
        byte_lengths // 4
    )
