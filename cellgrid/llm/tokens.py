"""Token ids of many texts at once, exactly as the tokenizers library gives them.

The library's word-level vocabularies split a text at white space first and
encode every word by itself. So a batch of texts is split into words, each
distinct word into pieces, and each distinct piece is encoded once. The ids are
put back together with array operations. Pieces already met by a worker are
remembered up to a limit.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 600_000  # pieces a worker keeps
CHUNK_BYTES = 8_000_000  # text encoded at a time
# Words of these characters alone split into letters, single digits and marks in the same way as in the tokenizer.
PLAIN = "^[!-~À-ÖØ-öø-ÿ]*$"
PIECES = "('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+)"
LETTERS = re.compile("[a-zß-öø-ÿ]+")

_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins words.

    ``spec`` is the tokenizer's JSON text, so that executors need no file of their own.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(spec)
        # A run of small letters has nothing to normalise or split, so the model alone gives its ids.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, spec: str) -> WordEncoder:
        """This worker's encoder for ``spec``, built at first use."""
        key = hash(spec)
        if key not in _encoders:
            _encoders[key] = cls(spec)
        return _encoders[key]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of some distinct pieces, as 32-bit numbers."""
        found = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
        letters = [bool(LETTERS.fullmatch(pieces[i])) for i in missing]
        for tokenizer, kind in ((self.letters, True), (self.tokenizer, False)):
            places = [i for i, is_letters in zip(missing, letters) if is_letters is kind]
            for at in range(0, len(places), 20_000):
                part = places[at:at + 20_000]
                encoded = tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False)
                for i, e in zip(part, encoded):
                    found[i] = self.known[pieces[i]] = array("I", e.ids).tobytes()
        return found

    def _words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some distinct words in a row, and the number of ids of each word."""
        plain = pc.and_not(pc.match_substring_regex(distinct, PLAIN), pc.match_substring(distinct, "<|"))
        spaced = pc.replace_substring_regex(pc.utf8_lower(distinct), PIECES, r"\1 ")
        parts = pc.ascii_split_whitespace(pc.if_else(plain, spaced, distinct))
        flat = parts.flatten().dictionary_encode()
        encoded = self._pieces(flat.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded)) // 4
        return _joined(np.frombuffer(b"".join(encoded), "<u4"), sizes, flat.indices, parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) of non-null ``texts`` in a row, and the number of ids of each text."""
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten().dictionary_encode()
        return _joined(*self._words(flat.dictionary), flat.indices, parts)


def _joined(ids: np.ndarray, sizes: np.ndarray, chosen: pa.Array, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each list's ``chosen`` entries in a row, and the number of ids of each list.

    Entry *i* has ``sizes[i]`` of ``ids``, which hold all entries in order.
    """
    index = chosen.to_numpy(zero_copy_only=False)
    each = sizes[index]
    ends = np.cumsum(each, dtype=np.int32)  # a chunk is far below 2 ** 31 ids
    starts = np.cumsum(sizes, dtype=np.int32) - sizes
    places = np.repeat(starts[index] - ends + each, each)
    places += np.arange(len(places), dtype=np.int32)
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return ids[places], np.diff(np.concatenate([[0], ends])[bounds])


def text_chunks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a batch's texts (null: empty) of about ``CHUNK_BYTES``, with each slice's first row."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        base = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, base + CHUNK_BYTES)))
        yield at, texts.slice(at, end - at)
        at = end


def encoded_documents(batches, spec: str, end_id: int, column: str = "text", key: str = "doc_id"):
    """(keys, ids, lengths) of the documents of each chunk, ``end_id`` closing every document."""
    encoder = WordEncoder.of(spec)
    for batch in batches:
        for at, texts in text_chunks(batch, column):
            ids, sizes = encoder.encode(texts)
            closed = np.insert(ids, np.cumsum(sizes), np.uint32(end_id))
            yield batch.column(key).slice(at, len(texts)), closed, sizes + 1
