"""Fast exact encoding with a tokenizers vocabulary file.

Words repeat far more often than texts do.  Texts are therefore cut where no
token can span the cut, each distinct piece is encoded once per worker, and the
ids of a text are the joined ids of its pieces.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wordtally.llm.text_batches import Texts, kept_by_worker

_LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))]
_WORD = re.compile(f" ?[{''.join(_LETTERS)}]+")
#: Text encoded at once: the more, the fewer pieces are looked up again.
ENCODED_BYTES = 2 << 20
#: Pieces of one generation.  A worker remembers two: what was not met during the last one is forgotten.
_GENERATION = 150_000
#: Pieces handed to the tokenizer at once, which needs far more memory for each than the ids take.
_AT_ONCE = 2_500


def _table(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_SPACE, _STOP = _table(0x20, 0x0A), _table(*b".,")
_PLAIN, _LETTER = _table(*range(0x21, 0x7F)), _table(*range(48, 58), *range(65, 91), *range(97, 123))


def piece_starts(texts: Texts) -> np.ndarray:
    """Where the texts can be cut (in bytes) without changing their tokens.

    A cut goes before a space or newline, unless white space of any kind comes before it, and before a full
    stop or comma that follows a letter or digit.
    """
    n = len(texts.data)
    data = np.concatenate([np.zeros(3, np.uint8), texts.data])
    third, second, last, here = data[:n], data[1 : n + 1], data[2 : n + 2], data[3:]
    accented = (second == 0xC3) & (last != 0x97) & (last != 0xB7)
    # Other characters of two bytes follow 0xC4 or more; of three, white space is among those with these two bytes.
    wide = (last >= 0x80) & ~((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A))) & (second != 0xC2)
    start = _SPACE[here] & (_PLAIN[last] | wide) | _STOP[here] & (_LETTER[last] | accented)
    start[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(start)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file; the folder defaults to the TOKENIZER_DIR environment variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without adding special tokens.

    It fits vocabularies that split text before white space and between letters and punctuation, as the
    byte-level and the word-end BPE files do.  A special token spelled out in a
    text gives its own id, as when the tokenizer encodes the whole text.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.symbols = str.maketrans({c: self._symbols(c) for c in _LETTERS} | {" ": self._symbols(" a")[:-1]})
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text in an Arrow string column; none for a null."""
        texts = Texts.of(column)
        starts = piece_starts(texts)
        ends = pa.py_buffer(np.append(starts, len(texts.data)))
        pieces = pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(texts.data)).dictionary_encode()
        ids = self._ids(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, first = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        order = pieces.indices.to_numpy()
        sizes = sizes[order]
        after = np.cumsum(sizes)
        joined = flat[np.arange(sizes.sum()) + np.repeat(first[order] - after + sizes, sizes)]
        cuts = np.append(0, after)[np.searchsorted(starts, texts.offsets)]
        return [joined[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > _GENERATION:
            self.known, self.older = {}, self.known
        missing = set(pieces).difference(self.known)
        self.known.update((piece, self.older[piece]) for piece in missing.intersection(self.older))
        missing.difference_update(self.older)
        new = []
        for piece in missing:
            if _WORD.fullmatch(piece):
                self.known[piece] = self._word(piece)
            else:
                new.append(piece)
        for at in range(0, len(new), _AT_ONCE):
            some = new[at : at + _AT_ONCE]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[piece] = array("I", found.ids).tobytes()
        return [self.known[piece] for piece in pieces]

    def _symbols(self, text: str) -> str:
        """How the vocabulary spells a short text once it is normalized and split."""
        normal = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(text) if normal else text)[0][0]

    def _word(self, piece: str) -> bytes:
        """Ids of a word of Latin letters, which are spelled one by one and never split."""
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece.translate(self.symbols))]).tobytes()


def encoder_for(vocabulary: str) -> PieceEncoder:
    """This worker's encoder for a vocabulary; it keeps what it has learned while its tasks encode with it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return kept_by_worker(("encoder", hash(vocabulary)), lambda: PieceEncoder(vocabulary))
