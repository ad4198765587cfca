"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes with the counts of the bytes
that followed them. A text's code length under a language is the sum over its bytes: the
longest known context predicts the byte or, if the byte never followed it there, pays for an
escape to the next shorter context, down to equal odds for all 256 bytes. The language with
the shortest code wins. The counts are frozen after training, so the cost of every byte in
every context is tabled once and scoring is a table look-up for all languages together.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.llm.pretokens import text_slices
from clickwell.llm.workers import only_model

ORDER = 3
PAD = b"\n" * ORDER  # what a text's first bytes follow
SPAN = 1 << 20  # bytes scored at a time


@dataclasses.dataclass
class ContextTrees:
    """Frozen code lengths (bits) for all languages.

    ``symbol[byte]`` is the byte's number, 0 for bytes never seen in training. ``context[a, b, c]``
    (flat) is the row of the longest kept context that ends in the symbols a, b, c, and
    ``cost[row * symbols + s]`` holds the code length of symbol s there for every language.
    """

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    cost: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Total bits for each text (row) and language (column)."""
        n = int(self.symbol.max()) + 1
        data = np.frombuffer(b"".join(PAD + t for t in texts), "u1")
        begins = np.cumsum([0, *(len(t) + ORDER for t in texts)])
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(data) - ORDER, SPAN):
            s = self.symbol[data[at:at + SPAN + ORDER]]
            row = self.context[(s[:-3] * n + s[1:-2]) * n + s[2:-1]]
            bits = self.cost[row * n + s[3:]]
            # Each text's own bytes begin ORDER after its start; the padding in between counts for no text.
            edges = np.stack([begins[:-1], begins[1:] - ORDER], axis=1).ravel() - at
            first, last = np.searchsorted(edges, [0, len(bits)], side="right")
            cuts = np.unique(np.clip(np.concatenate([[0], edges[max(first - 1, 0):last]]), 0, len(bits) - 1))
            sums = np.add.reduceat(bits, cuts, axis=0, dtype="f8")
            owner = np.searchsorted(edges, cuts, side="right") - 1
            own = owner % 2 == 0
            np.add.at(total, owner[own] // 2, sums[own])
        return total


def build_trees(grams: dict[str, tuple[np.ndarray, np.ndarray]], contexts: int = 20_000) -> ContextTrees:
    """Trees from each language's four-byte strings (big-endian numbers) and their counts.

    Keeps the ``contexts`` most frequent ones of three bytes; shorter contexts are all kept.
    """
    languages = sorted(grams)
    seen = np.unique(np.concatenate([[(g >> s) & 255 for s in (0, 8, 16, 24)] for g, _ in grams.values()], axis=1))
    symbol = np.zeros(256, "i4")
    symbol[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    coded = {k: ([symbol[(g >> s) & 255].astype("i8") for s in (24, 16, 8, 0)], c) for k, (g, c) in grams.items()}
    rows, costs, base = [], [], None
    for order in range(ORDER + 1):
        keys = {k: sum(parts[ORDER - order + i] * n ** (order - 1 - i) for i in range(order)) if order else np.zeros(len(c), "i8")
                for k, (parts, c) in coded.items()}
        own, at = np.unique(np.concatenate(list(keys.values())), return_inverse=True)
        if order == ORDER:
            weight = np.bincount(at, np.concatenate([c for _, c in coded.values()]))
            own = np.sort(own[np.argsort(-weight, kind="stable")[:contexts]])
        cost = np.empty((len(own), n, len(languages)), "f4")
        shorter = np.full((len(own), n, len(languages)), 8.0) if base is None else base[1][np.searchsorted(base[0], own % n ** (order - 1))]
        for j, k in enumerate(languages):
            row = np.minimum(np.searchsorted(own, keys[k]), len(own) - 1)
            here = own[row] == keys[k]
            count = np.bincount(row[here] * n + coded[k][0][3][here], coded[k][1][here], len(own) * n).reshape(-1, n)
            kinds = (count > 0).sum(axis=1, keepdims=True)
            whole = count.sum(axis=1, keepdims=True) + kinds
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(kinds > 0, np.log2(whole / kinds), 0)
                cost[:, :, j] = np.where(count > 0, np.log2(whole / count), escape + shorter[:, :, j])
        base = (own, cost)
        rows.append(own)
        costs.append(cost)
    start = np.cumsum([0, *map(len, rows)])
    context = np.zeros(1, "i4")
    for order in range(1, ORDER + 1):
        context = np.tile(context, n)  # the same row as without the oldest byte, unless that context is kept
        context[rows[order]] = start[order] + np.arange(len(rows[order]))
    return ContextTrees(languages, symbol, context, np.concatenate(costs).reshape(-1, len(languages)))


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", documents: int = 2_000) -> ContextTrees | None:
    """Trees learnt from about ``documents`` whole texts of each language, chosen evenly by a hash.

    Rows without text or language are not used. None if no row is left.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text != '' and lang is not null")
    share = {r.lang: min(1.0, documents / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not share:
        return None
    part = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part * (1 << 20))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "text"):
            langs = np.array(batch.column(1).to_pylist(), object)
            for one in set(langs.tolist()):
                data = np.frombuffer(b"".join(PAD + t.encode() for t, k in zip(texts, langs) if k == one), "u1").astype("i8")
                found, counts = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [one] * len(found), "gram": found, "n": counts})

    counted = chosen.mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # as large as the trees, which the bounded training text bounds
    names = np.array(table["lang"].to_pylist(), object)
    gram, n = table["gram"].to_numpy(), table["n"].to_numpy()
    return build_trees({k: (gram[names == k], n[names == k]) for k in share if (names == k).any()}) if len(names) else None


def _value(sent: Broadcast) -> ContextTrees | None:
    return sent.value


def identify(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, replacing columns of these names.

    ``score`` is the share of the winner when every language weighs 2 to the power of minus its
    code length: 1 for certain, near 1 / languages for a guess. Texts without a letter, null ones
    included, are ``und`` with score 0; so are all texts without trained trees. Equal code lengths
    go to the first language by name.
    """
    docs = docs.drop("lang_pred", "score")
    model = docs.sparkSession.sparkContext.broadcast(trees)
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = only_model(_value, model)
        for part, texts in text_slices(batches, text):
            lettered = [own is not None and any(map(str.isalpha, t)) for t in texts]
            langs, scores = ["und"] * len(texts), [0.0] * len(texts)
            if any(lettered):
                bits = own.code_lengths([t.encode() for t in texts])
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                for i in np.flatnonzero(lettered).tolist():
                    langs[i], scores[i] = own.languages[best[i]], float(share[i])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs), pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, on which a trained model is judged."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
