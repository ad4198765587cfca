"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed hashes a few words of a short stretch and ignores those between them, so a
changed word spoils only the seeds that look at it. Seeds of the documents meet the sorted
seeds of the benchmark; every hit fixes how document and benchmark item line up, and the words
around it are compared one by one. The benchmark goes to the executors in blocks of a bounded
number of words. A single scan of the documents meets all blocks, so documents are never shuffled and a
passage that a third of them share costs no more than any other.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.llm.words import word_hashes

#: Positions a seed looks at. Wherever a quarter of 10 to 12 words is changed, one of these seeds stays whole.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 2, 4, 7), (0, 1, 3, 4, 5), (0, 1, 5, 7, 8))
#: The same for items of 5 to 9 words, which need shorter seeds.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4), (0, 3, 4, 5))
SHORT = range(5, 10)
#: Each mask with the sizes of the items it is for. Items under five words have to be there word by word.
ALL_MASKS = [*((m, range(SHORT.stop, 1 << 62)) for m in MASKS), *((m, SHORT) for m in SHORT_MASKS),
             *((tuple(range(n)), range(n, n + 1)) for n in range(1, SHORT.start))]
LEAK = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("at", T.LongType()),
                                 T.StructField("n_words", T.LongType()), T.StructField("n_equal", T.LongType())]))
FILTER = 1 << 22


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the mask laid at every position of a row of word hashes."""
    count = max(0, len(words) - mask[-1])
    out = np.zeros(count, "u8")
    for k in mask:
        out = (out ^ words[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclasses.dataclass
class BenchmarkBlock:
    """Some benchmark items: their words end to end, where each begins, and their sorted seeds by mask.

    Masks that no item needs are left out."""

    ids: list[int]
    words: np.ndarray
    begins: np.ndarray
    masks: list[tuple[int, ...]]
    seeds: list[np.ndarray]
    places: list[np.ndarray]
    maybe: list[np.ndarray]

    @classmethod
    def of(cls, ids: list[int], items: list[np.ndarray]) -> BenchmarkBlock:
        begins, words = np.cumsum([0, *map(len, items)]), np.concatenate(items)
        block = cls(ids, words, begins, [], [], [], [])
        sizes = np.diff(begins)
        for mask, meant in ALL_MASKS:
            found = seeds(words, mask)
            place = np.arange(len(found))
            item = np.searchsorted(begins, place, side="right") - 1
            inside = (item == np.searchsorted(begins, place + mask[-1], side="right") - 1) & (sizes[item] >= meant.start) & (sizes[item] < meant.stop)
            found, place = found[inside], place[inside]
            if not len(found):
                continue
            order = np.argsort(found, kind="stable")
            maybe = np.zeros(FILTER, bool)
            maybe[found & np.uint64(FILTER - 1)] = True
            block.masks.append(mask)
            block.seeds.append(found[order])
            block.places.append(place[order])
            block.maybe.append(maybe)
        return block

    def alignments(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, offset): item word i lies at document word offset + i if nothing was inserted."""
        found = []
        for mask, own, places, maybe in zip(self.masks, self.seeds, self.places, self.maybe):
            seed = seeds(words, mask)
            at = np.flatnonzero(maybe[seed & np.uint64(FILTER - 1)])
            first, last = (np.searchsorted(own, seed[at], side=side) for side in ("left", "right"))
            times = last - first
            hit = np.repeat(first - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
            place = places[hit]
            item = np.searchsorted(self.begins, place, side="right") - 1
            found.append(np.stack([item, np.repeat(at, times) - place + self.begins[item]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def leaks(self, words: np.ndarray, begins: np.ndarray, window: int, share: float) -> dict[int, list[dict]]:
        """Overlaps by document number, one for each item: the alignment with the most equal words.

        An overlap has a stretch of ``window`` words (all of a shorter item) with at least ``share`` of them equal.
        """
        best: dict[tuple[int, int], dict] = {}
        for item, offset in self.alignments(words).tolist():
            own = self.words[self.begins[item]:self.begins[item + 1]]
            # The seed lies in one document; the comparison stays within it.
            for doc in range(max(0, int(np.searchsorted(begins, offset, side="right")) - 1), len(begins) - 1):
                low, high = max(offset, begins[doc]), min(offset + len(own), begins[doc + 1])
                if begins[doc] >= offset + len(own):
                    break
                if high <= low:
                    continue
                equal = words[low:high] == own[low - offset:high - offset]
                size = min(window, len(own))
                sums = np.concatenate([[0], np.cumsum(equal)])
                if len(equal) < size or (sums[size:] - sums[:-size]).max() < share * size:
                    continue
                hits = np.flatnonzero(equal)
                leak = {"item_id": self.ids[item], "at": int(low - begins[doc] + hits[0]),
                        "n_words": int(hits[-1] - hits[0] + 1), "n_equal": len(hits)}
                if leak["n_equal"] > best.get((doc, item), {"n_equal": 0})["n_equal"]:
                    best[doc, item] = leak
        out: dict[int, list[dict]] = {}
        for (doc, _), leak in sorted(best.items()):
            out.setdefault(doc, []).append(leak)
        return out


def benchmark_blocks(benchmark: DataFrame, key: str, text: str, most: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about ``most`` words; a longer item is a block of its own."""
    ids, items, held = [], [], 0
    for row in benchmark.select(F.col(key).cast("long"), word_hashes(F.col(text))).toLocalIterator():
        words = np.array(row[1], "i8").view("u8")
        if held and held + len(words) > most:
            yield BenchmarkBlock.of(ids, items)
            ids, items, held = [], [], 0
        if len(words):
            ids.append(row[0])
            items.append(words)
            held += len(words)
    if items:
        yield BenchmarkBlock.of(ids, items)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 12, share: float = 0.75, text: str = "text",
               item_key: str = "item_id", item_text: str = "text", block_words: int = 2_000_000) -> DataFrame:
    """Adds ``leaks``: for every benchmark item found in the document its item_id, the first word of
    the overlap (``at``, from 0), its length and the number of equal words.

    An overlap needs ``window`` words in a row, or all words of a shorter item, of which a ``share``
    is equal in place. With the default window and share none is missed; other values can allow
    changes that spoil every seed. Case and punctuation don't count. All rows and other columns stay; null and
    empty texts have no leaks, and neither does anything if the benchmark is empty. Items of fewer
    than five words are found where all their words are; items without a word never. A column ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("leaks")
    names = docs.columns
    found = docs.select(F.struct(*names).alias("row"), F.array().cast(LEAK).alias("leaks"), word_hashes(F.col(text)).alias("words"))
    for block in benchmark_blocks(benchmark, item_key, item_text, block_words):
        found = _search(found, spark.sparkContext.broadcast(block), window, share)
    return found.select("row.*", "leaks")


def _search(docs: DataFrame, block, window: int, share: float) -> DataFrame:
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                words = part.column(part.num_columns - 1)
                begins = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
                leaks = block.value.leaks(words.flatten().to_numpy().view("u8"), begins, window, share)
                before = part.column(part.num_columns - 2)
                if leaks:
                    lists = [old + leaks.get(i, []) for i, old in enumerate(before.to_pylist())]
                    before = pa.array(lists, before.type)
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], before, words], names=names)

    return docs.mapInArrow(run, docs.schema)
