"""Fast exact encoding of whole texts with a byte-level BPE tokenizer.

Such a tokenizer first splits a text into words, numbers, signs and white space,
and never merges across these splits.  Natural text repeats its words, so a
batch is cut at splits that two neighbouring characters prove, each distinct
piece is encoded once by the ``tokenizers`` library, and the ids are put together
again.  The pieces seen first, among them the frequent ones, are remembered up to
a fixed number, also for later tasks of the same Python worker.  The ids are
those of encoding every text whole.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Vocabulary file used when the caller names none.
VOCABULARY = "byte_bpe_50k.json"
# Id that closes every document.
END_ID = 0
# How a vocabulary must split texts to be encoded by pieces; with any other, texts are encoded whole.
SPLITS = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Pieces that are encoded as one text, and such texts in one call: encodings take much memory until read.
WORDS_PER_TEXT, TEXTS_PER_CALL = 2000, 16
# An ordinary piece: no white space but one space before it, and not longer than this many bytes.
ORDINARY, ORDINARY_BYTES = r"^ ?[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+$", 100

# Kinds of characters.  UNSURE may be white space; OTHER is not, but may be a letter, a digit or a sign.
UNSURE, LETTER, DIGIT, SIGN, QUOTE, OTHER, SPACE, LINE = range(8)
# Whether a text always splits between a character of one kind and one of another.
SPLIT_BETWEEN = np.zeros((8, 8), bool)
SPLIT_BETWEEN[LETTER : OTHER + 1, [SPACE, LINE]] = True
SPLIT_BETWEEN[LETTER, [DIGIT, SIGN, QUOTE]] = True
SPLIT_BETWEEN[DIGIT, [LETTER, SIGN, QUOTE]] = True
SPLIT_BETWEEN[SIGN, [LETTER, DIGIT]] = True


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokenizer_json(path: str | None = None) -> str:
    """Content of a vocabulary file, read where the job is planned, so that tasks need no such file."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start : start + length]`` one after another."""
    ends = np.cumsum(lengths)
    steps = np.repeat((starts - (ends - lengths)).astype(np.int32), lengths)
    steps += np.arange(len(steps), dtype=np.int32)
    return flat[steps]


def joined(encodings: list) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a list of encodings, and the number of ids of each."""
    parts = [e.ids for e in encodings]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.fromiter(chain.from_iterable(parts), np.uint32, int(lengths.sum()))
    return flat, lengths


def kind(char: str) -> int:
    """The kind of a character, as far as all versions of Unicode agree on it."""
    if char in " \t\n\r":
        return SPACE if char == " " else LINE
    if unicodedata.category(char)[0] in "CZ":
        return UNSURE
    if char < "\u0250" and char.isalpha():
        return LETTER
    if char.isascii():
        return DIGIT if char.isdigit() else QUOTE if char == "'" else SIGN
    return OTHER


@lru_cache(maxsize=1)
def kinds_of_characters() -> np.ndarray:
    """The kind of each character up to U+FFFF."""
    return np.array([kind(chr(code)) for code in range(1 << 16)], np.uint8)


def kinds_of_bytes(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, the kind of the character that it belongs to."""
    table = kinds_of_characters()
    kinds = np.append(table[:128], np.full(128, OTHER, np.uint8))[data]
    for width, mark in ((2, 0b110), (3, 0b1110)):
        first = np.flatnonzero(data >> (7 - width) == mark)
        code = data[first].astype(np.int32) & (0x7F >> width)
        for i in range(1, width):
            code = code << 6 | data[first + i] & 0x3F
        for i in range(width):
            kinds[first + i] = table[code]
    return kinds


def pieces_of(texts: pa.StringArray, uncut: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """Cut texts where they always split, except the ``uncut`` ones; also return the bounds of each text's pieces."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = kinds_of_bytes(data)
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = SPLIT_BETWEEN.ravel()[kinds[:-1] << 3 | kinds[1:]]
    cut[offsets] = True
    # A line break or tab on its own does not belong to the word after it.
    after = np.flatnonzero(cut[:-2] & (kinds[:-1] == LINE)) + 1
    cut[after] |= (kinds[after] >= LETTER) & (kinds[after] <= OTHER)
    for i in np.flatnonzero(uncut):
        cut[offsets[i] + 1 : offsets[i + 1]] = False
    bounds = np.flatnonzero(cut).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    return pieces, np.searchsorted(bounds, offsets)


class TextEncoder:
    """Encodes arrays of texts; a control string of the vocabulary inside a text gives its own id, as in the library."""

    def __init__(self, vocabulary: str, memo_words: int = 300_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.control_strings = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        rules, self.line_id = json.loads(vocabulary), self._whole(["\n"])[0]
        self.by_pieces = (
            len(self.line_id) == 1
            and SPLITS.items() <= (rules.get("pre_tokenizer") or {}).items()
            and not any(rules.get(name) for name in ("normalizer", "truncation", "padding"))
        )
        self.memo_words = memo_words
        self.pieces = pa.array([""], pa.string())
        self.flat, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    @property
    def words(self) -> pa.Array:
        """The pieces that stay known, without the space before them."""
        return pc.utf8_ltrim(self.pieces, " ")

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return joined(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _has_control_string(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for control in self.control_strings:
            found |= pc.match_substring(texts, control).to_numpy(zero_copy_only=False)
        return found

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode ordinary pieces as lines of long texts: ids with those of the line ends, and where each piece starts and its length."""
        bounds = np.append(np.arange(0, len(words), WORDS_PER_TEXT), len(words)).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), words), "\n")
        texts = pc.binary_join_element_wise(lines, "", "\n").to_pylist()
        calls = [texts[i : i + TEXTS_PER_CALL] for i in range(0, len(texts), TEXTS_PER_CALL)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(self._whole(call)[0] for call in calls)])
        ends = np.flatnonzero(ids == self.line_id)
        lengths = np.diff(ends, prepend=-1) - 1
        return ids, ends - lengths, lengths

    def _learn(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode new pieces and remember the first ordinary ones: all ids, and where those of each piece start and their number."""
        ordinary = pc.and_(pc.match_substring_regex(pieces, ORDINARY), pc.less_equal(pc.binary_length(pieces), ORDINARY_BYTES))
        ordinary = ordinary.to_numpy(zero_copy_only=False) & ~self._has_control_string(pieces)
        starts, lengths = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        ids, starts[ordinary], lengths[ordinary] = self._words(pieces.filter(pa.array(ordinary)))
        rare_ids, rare = self._whole(pieces.filter(pa.array(~ordinary)).to_pylist())
        starts[~ordinary], lengths[~ordinary] = len(ids) + np.cumsum(rare) - rare, rare

        kept = np.flatnonzero(ordinary)[: max(self.memo_words - len(self.pieces), 0)]
        if len(kept):
            self.pieces = pa.concat_arrays([self.pieces, pieces.take(pa.array(kept))])
            self.starts = np.concatenate([self.starts, starts[kept] + len(self.flat)])
            self.lengths = np.concatenate([self.lengths, lengths[kept]])
            self.flat = np.concatenate([self.flat, ids[: starts[kept[-1]] + lengths[kept[-1]]]])
        return np.concatenate([ids, rare_ids]), starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not self.by_pieces:
            return self._whole(texts.to_pylist())
        if not pc.any(pc.not_equal(texts, "")).as_py():
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        pieces, bounds = pieces_of(texts, self._has_control_string(texts))
        coded = pieces.dictionary_encode()
        known = pc.index_in(coded.dictionary, value_set=self.pieces)
        flat, starts, lengths = self.flat, self.starts, self.lengths
        places = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).copy()
        if known.null_count:
            places[places < 0] = np.arange(known.null_count) + len(starts)
            new_ids, new_starts, new_lengths = self._learn(coded.dictionary.filter(pc.is_null(known)))
            starts, lengths = np.concatenate([starts, new_starts + len(flat)]), np.concatenate([lengths, new_lengths])
            flat = np.concatenate([flat, new_ids])
        piece = places[coded.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(lengths[piece])])
        return ragged(flat, starts[piece], lengths[piece]), np.diff(ends[bounds])


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python process: loading a vocabulary and learning its frequent words takes long."""
    return TextEncoder(vocabulary)


def slices(batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int = 8 << 20, max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            end = int(np.searchsorted(ends, before + max_bytes, side="right"))
            end = min(max(end, start + 1), start + max_rows, len(sizes))
            yield batch.slice(start, end - start)
            start = end


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Close every document with ``end_id``; also return where each document starts (one bound more than documents)."""
    bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.full(bounds[-1], end_id, np.uint32)
    inside = np.ones(len(out), bool)
    inside[bounds[1:] - 1] = False
    out[inside] = ids
    return out, bounds
