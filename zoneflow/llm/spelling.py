"""Group spelling variants: words one edit apart, with a rare one under a far more frequent one.

Letters are hashed to a few symbols.  Over so small an alphabet, every word that
one insertion, deletion or replacement can make of a reduced word can be listed.
Two words one edit apart reduce to the same word or to two words one edit apart,
so joining these lists with the reduced vocabulary finds all of them.  Words that
only reduce alike are told apart on their full spelling.

Reduced words are kept as 64-bit hashes, of which every edit's follows in a few
steps from running sums, so a very long word costs no more per letter than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import saved
from .text_hashes import mixed, powers

#: Symbols that letters are hashed to: more make longer lists, fewer make more words reduce alike.
SYMBOLS = 2
#: Letters whose edits are listed at once.
PART = 1 << 15

LETTERS = "[A-Za-zÀ-ÿ]+"


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters of a text, with A-Z in lower case; none for a null text."""
    found = F.regexp_extract_all(text, F.lit(f"({LETTERS})"))
    return F.transform(found, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def count_words(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """The vocabulary of a column ``word``: each word of enough code points that occurs often enough, with its count n."""
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least)


class Reduced:
    """Words over the reduced alphabet, one after another, with what the hash of any edit needs.

    An edit leaves one half of a word as it is.  That half is hashed in full spelling
    into the edit's key, so far fewer unrelated words share one.
    """

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        self.lengths = np.array([len(word) for word in words], dtype=np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(letters)) - self.starts[self.word]
        self.symbols = mixed(letters) % np.uint64(SYMBOLS)
        self.up, self.down = powers(int(self.lengths.max(initial=0)) + 2)
        sums = running(self.symbols + np.uint64(1), self.up[self.place])
        self.before = sums[:-1] - sums[self.starts][self.word]
        self.total = sums[self.ends] - sums[self.starts]
        self.spelled = running(mixed(letters), self.up[self.place])
        # One bit per letter that occurs an odd number of times; an edit flips two of them at most.
        bits = np.uint64(1) << (mixed(letters) >> np.uint64(58))
        self.odd = np.bitwise_xor.reduceat(bits, self.starts).view(np.int64) if len(words) else np.zeros(0, np.int64)

    def half(self, word: np.ndarray, size: np.ndarray, front: np.ndarray | bool) -> np.ndarray:
        """The first or last ``size`` letters of words in full spelling."""
        first = np.where(front, self.starts[word], self.ends[word] - size)
        shift = self.down[first - self.starts[word]]
        return mixed((self.spelled[first + size] - self.spelled[first]) * shift + np.asarray(front).astype(np.uint64))

    def keys(self, front: bool) -> np.ndarray:
        """The key of every word itself, with its first or last half."""
        return key_of(self.total, self.lengths, self.half(np.arange(len(self.lengths)), self.lengths // 2, front))

    def edits(self, first: int, last: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys of the unchanged words and of all edits at the letters first to last, with the index of the word of each.

        Edits in one half that give the same reduced word are listed once: in a run of equal
        symbols only the last is deleted, and a symbol is inserted only after its like.
        """
        part = slice(first, last)
        word, symbol, before, place = self.word[part], self.symbols[part], self.before[part], self.place[part]
        total, length, power = self.total[word], self.lengths[word], self.up[place]
        final, after, one = place == length - 1, total - before, np.uint64(1)
        following = self.symbols[np.minimum(np.arange(first, last) + 1, len(self.symbols) - 1)]
        shorter, same, longer = ((length + change) // 2 for change in (-1, 0, 1))

        kept = self.half(word, shorter, place >= shorter)
        fresh = final | (place == shorter - 1) | (following != symbol)
        sums = before + (after - (symbol + one) * power) * self.down[1]
        yield key_of(sums, length - 1, kept)[fresh], word[fresh]

        replaced = self.half(word, same, place >= same)
        inserted = self.half(word, longer, place >= longer)
        behind = self.half(word[final], longer[final], True)
        for other in np.arange(SYMBOLS, dtype=np.uint64):
            fresh = (symbol != other) | (place == 0) | (place == same)
            yield key_of(total + (other - symbol) * power, length, replaced)[fresh], word[fresh]
            fresh = (symbol != other) | (place == longer - 1)
            sums = before + (other + one) * power + after * self.up[1]
            yield key_of(sums, length + 1, inserted)[fresh], word[fresh]
            sums = (total + (other + one) * self.up[place + 1])[final]
            yield key_of(sums, length[final] + 1, behind), word[final]


def running(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * factors)])


def key_of(sums: np.ndarray, lengths: np.ndarray, half: np.ndarray) -> np.ndarray:
    return mixed(mixed(sums + lengths.astype(np.uint64)) + half).view(np.int64)


def word_keys(batches):
    """Both keys of every word, with the word and its count; ``front`` marks the key with its first half."""
    for batch in batches:
        reduced = Reduced(batch.column("near").to_pylist())
        for front in (True, False):
            cells = [pa.array(reduced.keys(front)), pa.array(reduced.odd), pa.array(np.full(batch.num_rows, front))]
            yield pa.RecordBatch.from_arrays([*cells, *batch.columns], ["key", "near_odd", "front", "near", "near_n"])


def edit_keys(batches):
    """The keys under which every word may find a near one."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        reduced = Reduced(batch.column("word").to_pylist())
        for first in range(0, len(reduced.symbols), PART):
            found = list(reduced.edits(first, min(first + PART, len(reduced.symbols))))
            word = np.concatenate([word for _, word in found])
            cells = [np.concatenate([keys for keys, _ in found]), reduced.odd[word], ids[word]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, cells)), ["key", "odd", "id"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair of words that exactly one inserted, deleted or replaced code point tells apart.

    ``vocabulary`` holds distinct non-empty words and their counts n; the result has word, n,
    near and near_n.
    """
    words = vocabulary.select("word", "n", F.xxhash64("word").alias("id"))
    edits = words.select("id", "word").mapInArrow(edit_keys, "key long, odd long, id long")
    own = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    own = own.mapInArrow(word_keys, "key long, near_odd long, front boolean, near string, near_n long")
    few = edits.join(own, "key").where("bit_count(odd ^ near_odd) <= 2").select("id", "front", "near", "near_n")
    alike = few.join(words, "id")
    # Words with equal first halves can also meet by their last ones; the first meeting counts.
    half = F.floor(F.length("near") / 2).cast("int")
    once = F.col("front") | (F.left("word", half) != F.left("near", half))
    return alike.where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")


def spelling_forms(vocabulary: DataFrame, factor: int = 10) -> DataFrame:
    """The word that each word of a vocabulary is probably a misspelling of: word, form, root, n, n_near, form_n.

    ``vocabulary`` holds distinct words and their counts n; null and empty ones are left out.
    ``form`` is the most frequent of the ``n_near`` words one edit away (ties: the smallest in
    code-point order), if it occurs at least ``factor`` times as often, else null.  ``root`` is where
    following forms ends: the word itself if it has none.  An empty vocabulary gives an empty result.
    """
    words = saved(vocabulary.where("word <> ''").select("word", "n"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best.select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")), "word", "left")
    is_form = F.col("near_n") >= factor * F.col("n")
    found = saved(
        found.select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    return found.join(roots(found.where("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(forms: DataFrame) -> DataFrame:
    """Where following ``form`` from each word ends: word, root.

    Each round doubles the steps that every word has followed.  Counts grow along the way, so it has no circles.
    """
    ends = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        ends = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return ends
