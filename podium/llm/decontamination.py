"""Finding passages of benchmark items in documents, allowing a few edits.

Every item is cut into overlapping windows, one of them from each word on, so
that a passage of 13 words is found wherever it starts. By the q-gram lemma, a stretch of
text within k edits of a window of length L shares at least L - q + 1 - k q of
its character q-grams, and on diagonals (position in the text less position in
the window) that differ by k at most. Shared q-grams are counted in bands of
diagonals that overlap by more than that; only bands that reach the bound are
aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.codes import coded, grams, sliced

#: Length of a window and distance of their starts, in bytes of normalised text.
WINDOW, STRIDE = 80, 40
#: Edits allowed in a window, and the length of the q-grams counted.
EDITS, Q = 4, 12
#: Every run of so many words is a window too (its first WINDOW bytes, if it is longer).
WORDS = 13
#: Q-grams that a full window shares with any text within EDITS of it. Shorter
#: runs of words are allowed fewer edits, so that they share as many if they can.
SHARED = WINDOW - Q + 1 - EDITS * Q
#: Diagonals from one band to the next; a band spans twice as many.
BAND = 16
#: Bytes between two documents that are searched together: more than a window's edits can skip.
GAP = EDITS + 1
#: Characters of benchmark text compared with all documents at a time.
BLOCK_CHARS = 16_000_000
RESULT = "doc_id bigint, item_id bigint, windows int, edits int, first_char bigint, last_char bigint"


def _ranges(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` on, ``count`` of them, one range after the other."""
    return np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)


class WindowIndex:
    """The windows of some benchmark items, and where each q-gram stands in the items."""

    def __init__(self, items: list[tuple[int, str]]):
        codes, ends = coded([text for _, text in items])
        none = np.zeros(0, np.int64)
        owner, start, size, edits = [none], [none], [none], [none]
        for i, (item, _) in enumerate(items):
            a, b = int(ends[i]) + 1, int(ends[i + 1]) - 1
            if b <= a:
                continue
            whole = min(WINDOW, b - a)
            even = np.array(sorted({*range(a, b - whole + 1, STRIDE), b - whole}))
            first = a + np.flatnonzero(codes[a - 1 : b - 1] == 32)
            last = np.append(first[1:] - 1, b)[WORDS - 1 :]
            runs = np.minimum(WINDOW, last - first[: len(last)])
            start += [even, first[: len(last)]]
            size += [np.full(len(even), whole), runs]
            # Fewer edits are allowed in a window too short for the bound to tell.
            edits += [np.full(len(even), min(EDITS, max(0, (whole - Q) // Q))), np.clip((runs - Q + 1 - SHARED) // Q, 0, EDITS)]
            owner.append(np.full(len(even) + len(last), item, np.int64))
        starts, sizes = np.concatenate(start), np.concatenate(size)
        _, kept = np.unique(starts * (WINDOW + 1) + sizes, return_index=True)
        self.start, self.size = starts[kept], sizes[kept]
        self.item, self.edits = np.concatenate(owner)[kept], np.concatenate(edits)[kept]
        self.least = np.maximum(1, self.size - Q + 1 - self.edits * Q)
        self.codes = np.concatenate((codes, np.zeros(WINDOW, np.uint8)))
        hashes = grams(codes, Q)
        self.place = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.place]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.hashes >> np.uint64(42)).astype(np.int64)] = True

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text and in the items of q-grams that both have, if enough lie on near diagonals."""
        hashes = grams(codes, Q)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(42)).astype(np.int64)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        count = np.searchsorted(self.hashes, hashes[at], "right") - low
        place = self.place[_ranges(low, count)]
        at = np.repeat(at, count)
        band = (at - place + len(self.codes)) // BAND
        bands, number, size = np.unique(band, return_inverse=True, return_counts=True)
        near = np.zeros((2, len(bands)), np.int64)
        next_to = np.diff(bands) == 1
        near[0, 1:][next_to] = size[:-1][next_to]
        near[1, :-1][next_to] = size[1:][next_to]
        enough = (size + near.max(axis=0) >= self.least.min(initial=WINDOW))[number]
        return at[enough], place[enough]

    def candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows, and the first diagonals of their bands, with enough shared q-grams."""
        at, place = self.shared(codes)
        low = np.searchsorted(self.start, place - WINDOW + Q, "left")
        count = np.searchsorted(self.start, place, "right") - low
        window = _ranges(low, count)
        offset = np.repeat(place, count) - self.start[window]
        inside = offset + Q <= self.size[window]
        window = window[inside]
        band = (np.repeat(at, count)[inside] - offset[inside] + WINDOW) // BAND
        span = len(codes) // BAND + 16
        keys = np.concatenate((window * span + band, window * span + band - 1))
        keys, shared = np.unique(keys[keys >= 0], return_counts=True)
        keys = keys[shared >= self.least[keys // span]] if len(keys) else keys
        return keys // span, (keys % span) * BAND - WINDOW

    def aligned(self, codes: np.ndarray, window: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least edits between each window and a stretch on its band, and where that stretch ends."""
        width = 2 * BAND + 2 * EDITS
        far = WINDOW + 1
        padded = np.concatenate((np.zeros(2 * WINDOW, np.uint8), codes, np.zeros(2 * WINDOW + width, np.uint8)))
        start = diagonal - EDITS + 2 * WINDOW
        lanes = np.arange(width)
        cost = np.zeros((len(window), width), np.int64)
        result = cost.copy()
        for i in range(WINDOW):
            text = padded[start[:, None] + lanes + i]
            match = cost + (text != self.codes[self.start[window] + i][:, None])
            skip = np.concatenate((cost[:, 1:], np.full((len(window), 1), far)), axis=1) + 1
            cost = np.minimum(match, skip)
            cost = np.minimum.accumulate(cost - lanes, axis=1) + lanes
            result = np.where((self.size[window] == i + 1)[:, None], cost, result)
        lane = result.argmin(axis=1)
        return result[np.arange(len(window)), lane], diagonal - EDITS + lane + self.size[window]


def _leaks(index: WindowIndex, ids: np.ndarray, texts: list[str]) -> pd.DataFrame:
    joined, ends = coded(texts)
    moved = np.arange(len(ends)) * GAP
    codes = np.zeros(len(joined) + moved[-1], np.uint8)
    codes[np.arange(len(joined)) + np.repeat(moved[:-1], np.diff(ends))] = joined
    ends = ends + moved
    window, diagonal = index.candidates(codes)
    edits, stop = index.aligned(codes, window, diagonal)
    good = edits <= index.edits[window]
    window, edits, stop = window[good], edits[good], stop[good]
    stop = np.clip(stop, 1, len(codes))
    doc = np.searchsorted(ends, stop - 1, "right") - 1
    found = pd.DataFrame({
        "doc": doc, "item_id": index.item[window], "window": window, "edits": edits,
        "first_char": np.maximum(stop - index.size[window] - ends[doc], 0), "last_char": stop - ends[doc],
    })
    best = found.sort_values("edits").drop_duplicates(["doc", "window"])
    rows = best.groupby(["doc", "item_id"], as_index=False).agg(
        windows=("window", "size"), edits=("edits", "min"), first_char=("first_char", "min"), last_char=("last_char", "max"))
    return rows.assign(doc_id=ids[rows["doc"].to_numpy(dtype=np.int64)]).drop(columns="doc")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item of which the document holds a passage.

    A passage is any 13 words of the item in a row, the whole of a shorter item, or
    one of its windows with a few edits.

    Columns: ``doc_id``, ``item_id``, ``windows`` (how many of the item's
    windows were found), ``edits`` (fewest in a window), ``first_char`` and
    ``last_char`` (where they lie in the normalised text). Texts are compared in
    lower case, with each run of punctuation and white space as one space.

    The benchmark is a query set: it is sent to the documents in blocks of at
    most :data:`BLOCK_CHARS` characters, and documents never move. Null and
    empty texts and items match nothing, nor do items shorter than a q-gram.
    Repeated rows are found each; rows without an id are not reported.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).where("item_id IS NOT NULL").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    texts = docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text")
    ).where("id IS NOT NULL")
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([(r["item_id"], r["text"]) for r in part.collect()]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids, held = batch["id"].to_numpy(), batch["text"].tolist()
                for a, b in sliced(held):
                    yield _leaks(index.value, ids[a:b], held[a:b])

        found.append(texts.mapInPandas(search, RESULT))
    return reduce(DataFrame.union, found)
