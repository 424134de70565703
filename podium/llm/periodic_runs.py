"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period p (words p apart are equal)
that spans several periods and that no neighbouring word extends. Runs are found
in time in proportion to the text, whatever their periods:

* A suffix tree (Ukkonen's algorithm) orders all suffixes, and an Euler tour of it
  tells in constant time how far two suffixes agree. A second tree does the same
  for the reversed text.
* Every run contains a Lyndon word of the length of its period, which reaches from
  its start to the next smaller or to the next greater suffix. So each position
  gives two candidates, which are extended in both directions.

Trees are only built over words that a run can hold. All words of a run of three
periods lie in passages of some length that occur twice in the text, and most
texts have no such passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.codes import grams

#: Shortest run, and the least number of periods that it spans.
LEAST_WORDS = 24
LEAST_PERIODS = 3


class SuffixTree:
    """A suffix tree that tells how many symbols two suffixes have in common.

    ``rank`` is each suffix's place in sorted order; one that begins another comes first.
    """

    def __init__(self, text: np.ndarray):
        self.rank, agree = _toured(*_grown(text.tolist()))
        self._least = [agree]  # of 1, 2, 4 ... neighbours
        while 2 << (level := len(self._least) - 1) <= len(agree):
            half = self._least[-1]
            self._least.append(np.minimum(half[: -(1 << level)], half[1 << level :]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes that start at ``a`` and at ``b`` have in common; ``a`` and ``b`` differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for n in np.unique(level):
            here = level == n
            out[here] = np.minimum(self._least[n][low[here]], self._least[n][high[here] - (1 << n)])
        return out


def _grown(text: list[int]) -> tuple[dict[int, int], int, list[int], list[int]]:
    """Ukkonen's suffix tree of ``text`` with an end mark, which is symbol 0 (all others move up by one).

    Returns each node by ``parent * width + first symbol``, the width, the suffix
    that ends at each node (-1 for inner ones), and each inner node's depth.
    """
    text = [c + 1 for c in text] + [0]
    end, width = len(text), max(text) + 1
    child: dict[int, int] = {}
    first, stop, suffix, depth, link = [0], [0], [-1], [0], [0]
    node = edge = length = waiting = 0  # The place reached, and how many suffixes still end there.
    for at, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * width + text[edge]
            below = child.get(key)
            if below is None:
                parent = node
            else:
                start = first[below]
                span = stop[below] - start
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if text[start + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                parent = child[key] = len(first)
                first.append(start)
                stop.append(start + length)
                suffix.append(-1)
                depth.append(waiting - 1)
                link.append(0)
                first[below] = start + length
                child[parent * width + text[start + length]] = below
            child[parent * width + symbol] = len(first)
            first.append(at)
            stop.append(end)
            suffix.append(at - waiting + 1)
            depth.append(0)
            link.append(0)
            if unlinked:
                link[unlinked] = parent
            unlinked = parent
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return child, width, suffix, depth


def _toured(child: dict[int, int], width: int, suffix: list[int], depth: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's rank, and for each rank how many symbols the suffix shares with the one before.

    An Euler tour visits the leaves in order. The lowest node between two leaves is
    their lowest common ancestor, so the tour keeps its depth alone.
    """
    keys = np.fromiter(child.keys(), np.int64, len(child))
    order = np.argsort(-keys)  # The tour's stack takes a node's last child first.
    below, parent = np.fromiter(child.values(), np.int64, len(child))[order], keys[order] // width
    back = np.full(len(suffix), -1)  # Depth that the tour returns to before it visits a later child.
    later = np.append(parent[:-1] == parent[1:], False)
    back[below[later]] = np.array(depth)[parent[later]]
    ends = np.searchsorted(-parent, -np.arange(len(suffix)), "right").tolist()
    begins = np.searchsorted(-parent, -np.arange(len(suffix))).tolist()
    below, back = below.tolist(), back.tolist()
    leaves, agree, lowest, stack = [], [], 0, [0]
    while stack:
        node = stack.pop()
        if back[node] >= 0:
            lowest = back[node]
        if suffix[node] < 0:
            stack += below[begins[node] : ends[node]]
        else:
            leaves.append(suffix[node])
            agree.append(lowest)
    rank = np.empty(len(leaves), np.int64)
    rank[leaves] = np.arange(len(leaves))
    return rank, np.array(agree)


def _next_smaller(values: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or the number of values."""
    out, open_ = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            out[open_.pop()] = at
        open_.append(at)
    return out


def runs_of(text: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Start, length and period of all runs of a sequence of small integers, in this order."""
    size = len(text)
    if size < least:
        return np.empty((0, 3), np.int64)
    ahead, back = SuffixTree(text), SuffixTree(text[::-1])
    rank = ahead.rank[:size]
    start = np.tile(np.arange(size), 2)
    after = np.array(_next_smaller(rank.tolist()) + _next_smaller((-rank).tolist()))
    start, after = start[after < size], after[after < size]
    stop = after + ahead.common(start, after)
    period = after - start
    start = start - back.common(size - start, size - after)
    found = np.column_stack([start, stop - start, period])
    return np.unique(found[found[:, 1] >= np.maximum(least, periods * period)], axis=0)


def repeated_passages(text: np.ndarray, words: int) -> list[tuple[int, int]]:
    """Where each stretch begins and ends whose words all lie in some passage of ``words`` words that occurs twice."""
    if len(text) <= words:
        return []
    hashes = grams(text, words)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return []
    steps = np.zeros(len(text) + 1, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    steps[twice] += 1
    steps[twice + words] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(steps) > 0))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def text_runs(words: list[bytes], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Start, length and period of all runs of a text, by start and period."""
    known = {word: number for number, word in enumerate(dict.fromkeys(words))}
    text = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    found = [np.empty((0, 3), np.int64)]
    # Of a run, at least this many words recur one period later, and the same passages cover all of it.
    for start, stop in repeated_passages(text, least - least // periods):
        part = np.unique(text[start:stop], return_inverse=True)[1]
        found.append(runs_of(part, least, periods) + [start, 0, 0])
    return np.concatenate(found)


def find_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS, periods: int = LEAST_PERIODS
) -> DataFrame:
    """Every document with its runs, and its text with each run cut to its first period.

    Words are separated by ASCII white space. ``runs`` holds ``start`` (word number
    from 0), ``length`` and ``period`` of each stretch of ``least`` words and
    ``periods`` periods or more, by start and period. ``collapsed`` holds the other
    words, joined by single spaces; a word stays unless some run holds it after that
    run's first period. A null or empty text has no runs and an empty ``collapsed``.
    Other columns are ignored, and an empty table gives no rows.

    A text is handled as a whole. It takes about 100 bytes of memory a word, and 500
    for each word in repeated passages.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch["text"]:
                words = (text or "").encode("utf-8", "replace").split()
                found = text_runs(words, least, periods)
                if len(found):
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, found[:, 0] + found[:, 2], 1)
                    np.add.at(steps, found[:, 0] + found[:, 1], -1)
                    words = [word for word, held in zip(words, np.cumsum(steps)) if not held]
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                collapsed.append(b" ".join(words).decode())
            yield pd.DataFrame({id_col: batch["id"], "runs": runs, "collapsed": collapsed})

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(
        search, f"`{id_col}` {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """For each document of :func:`find_runs` its number of runs, its most repeated run, and digests.

    That run spans the most periods (the first of several, then the one with the
    smallest period); ``exponent_milli`` is 1,000 times that number, rounded down.
    Without runs these columns are null. ``runs_sha256`` is over a line
    ``start,length,period`` for each run, ``collapsed_sha256`` over the collapsed text.
    """
    more = "r.length * best.period > best.length * r.period"
    best = F.expr(f"reduce(slice(runs, 2, size(runs)), get(runs, 0), (best, r) -> CASE WHEN {more} THEN r ELSE best END)")
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("best", best).select(
        id_col,
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
