"""Encode texts into the pieces of a SentencePiece vocabulary, and back.

A text is cut into marked words: a space becomes U+2581 and starts a word.  The
distinct words of a batch are sorted, which walks their prefix tree depth-first:
the forward state of every shared prefix is computed once and reused by all
words below it.  The state of a prefix is the last piece of its best path.

The vocabularies in use rank their pieces by merge order, so a path is best when
each two neighbours are what merging their joined text gives; exactly one path
has that property.  Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .frames import kept, one_by_one

MARK = "▁"
#: Letters of words that a worker remembers between batches; beyond it, the memory starts anew.
REMEMBERED = 1_000_000
#: Texts encoded at once.
TOGETHER = 1000


class Pieces:
    """A merge-ranked vocabulary with byte fallback."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = [library.is_byte(i) or library.is_control(i) or library.is_unknown(i) for i in ids]
        self.ids = {library.id_to_piece(i): i for i in ids if not special[i]}
        self.rank = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b"" if special[i] else library.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])
        self.tails = {piece[i:] for piece in self.ids for i in range(len(piece))}
        self.known: dict[str, tuple[int, ...]] = {}
        self.letters = 0
        self.stays = lru_cache(maxsize=200_000)(self._stays)
        apart = "".join(re.escape(c) for c in "\n\t\r" if not any(c in piece for piece in self.ids))
        self.word = re.compile(f"[{apart}]|{MARK}*[^{MARK}{apart}]+|{MARK}+" if apart else f"{MARK}*[^{MARK}]+|{MARK}+")

    def merged(self, text: str) -> list[str]:
        """Merge the best-ranked neighbours until none are left; for equal ranks, the leftmost."""
        parts = list(text)
        while True:
            pairs = [(-self.rank[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.rank]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stays(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives these two again."""
        return self.merged(left + right) == [left, right]

    def ids_of(self, char_or_piece: str) -> tuple[int, ...]:
        found = self.ids.get(char_or_piece)
        return tuple(self.bytes[b] for b in char_or_piece.encode()) if found is None else (found,)

    def step(self, word: str, end: int, last: list[str]) -> None:
        """Add the last piece of the best path to ``end``, given those of all shorter prefixes."""
        start, ids, tails, stays = end - 1, self.ids, self.tails, self.stays
        piece = word[start:end]
        while not ((piece in ids or end - start == 1) and (start == 0 or stays(last[start], piece))):
            start -= 1
            piece = word[start:end]
            if start < 0 or piece not in tails:
                raise AssertionError(f"no path to {end} in {word!r}")
        last.append(piece)

    def path(self, last: list[str]) -> tuple[int, ...]:
        """Ids of the best path to the end of a word, followed back from its last piece."""
        end, found = len(last) - 1, []
        while end:
            found.append(self.ids_of(last[end]))
            end -= len(last[end])
        return tuple(chain.from_iterable(reversed(found)))

    def learn(self, words: set[str]) -> None:
        """Encode the words not yet known, in order, each from its common prefix with the one before."""
        if self.letters > REMEMBERED:
            self.known.clear()
            self.letters = 0
        before, last = "", [""]
        for word in sorted(words - self.known.keys()):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                self.step(word, end, last)
            self.known[word] = self.path(last)
            self.letters += len(word)
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for a null or empty one."""
        found = [self.word.findall((MARK + text).replace(" ", MARK)) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(found)))
        ids = self.known.__getitem__
        return [np.fromiter(chain.from_iterable(map(ids, words)), dtype=np.int32) for words in found]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")[1:]


def loaded(model: bytes) -> Pieces:
    """The vocabulary, kept by the Python worker for its later tasks."""
    key = ("pieces", hash(model))
    if key not in kept:
        kept.clear()
        kept[key] = Pieces(model)
    return kept[key]


def read_model(docs: DataFrame, path: str) -> bytes:
    """A vocabulary file, read by Spark from any store or from the driver's disk."""
    return docs.sparkSession.read.format("binaryFile").load(path).select("content").first()[0]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """All columns but ``text``, with ``pieces`` (ids) and ``restored``.

    ``restored`` tells whether decoding gives the text again; that fails only for
    U+2581, which the format can't tell from a space.  Null and empty texts have
    no pieces.  Whole texts are encoded in one pass without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in ("text", "pieces", "restored")]

    def encode(batches):
        pieces = loaded(shared.value)
        for batch in one_by_one(batches, keep=True):
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                texts = part.column("text").to_pylist()
                ids = pieces.encode(texts)
                restored = [pieces.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts, strict=True)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate([np.zeros(0, np.int32), *ids])
                cells = [*part.select(others).columns, pa.ListArray.from_arrays(ends, flat), pa.array(restored)]
                yield pa.RecordBatch.from_arrays(cells, [*others, "pieces", "restored"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    rows = docs.select(*[F.col(f"`{c}`") for c in others], "text")
    return rows.mapInArrow(encode, f"{kinds}pieces array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """All columns but ``pieces``, with the ``text`` that its ids stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    others = [c for c in encoded.columns if c not in ("text", "pieces")]

    def decode(batches):
        pieces = loaded(shared.value)
        for batch in one_by_one(batches, keep=True):
            texts = [None if ids is None else pieces.decode(ids) for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(others).columns, pa.array(texts, pa.string())], [*others, "text"])

    kinds = "".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}, " for c in others)
    return encoded.select(*[F.col(f"`{c}`") for c in others], "pieces").mapInArrow(decode, f"{kinds}text string")
