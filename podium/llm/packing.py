"""Packing documents into training sequences with as little padding as possible."""

from __future__ import annotations

import itertools
import os
import sys
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from podium.llm.storage import settle

LENGTH = 2048
#: The id put after each document.
SEPARATOR = 0
#: Memory in bytes for the words whose ids a Python worker remembers. One text's new words may exceed it.
CACHE_BYTES = 250_000_000
#: Pieces that one task packs after an exchange.
PIECES_PER_TASK = 200_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint, certified boolean"


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that splits at white space.

    Ids of a text are the ids of its space-separated parts in a row, so each
    part is tokenized once while it is remembered. Plain lower-case words skip
    the tokenizer's own normalising and splitting, which leave them as they are.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already.
        self.whole = Tokenizer.from_str(definition)
        self.words = Tokenizer.from_str(definition)
        self.words.normalizer = normalizers.Sequence([])
        self.words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of ``parts``. A word with a mark at its end is the word and the mark."""
        made_of: dict[str, tuple[str, str]] = {}
        for part in parts:
            mark = part[-1:] if part[-1:] in (".", ",") else ""
            stem = (part[:-1] if mark else part).lower()
            # Latin letters, whose composed and lower-case forms are final.
            if stem.isalpha() and max(stem) < "\u0250":
                made_of[part] = stem, mark
        stems = [w for w in {stem for stem, _ in made_of.values()} if w not in self.known]
        other = [w for w in parts | {".", ","} if w not in made_of and w not in self.known]
        for tokenizer, batch in ((self.words, stems), (self.whole, other)):
            for part, made in zip(batch, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                self.known[part] = np.array(made.ids, "<u4").tobytes()
        self.known[""] = b""
        for part, (stem, mark) in made_of.items():
            self.known[part] = self.known[stem] + self.known[mark]
        new = [*stems, *other, *(part for part, (stem, _) in made_of.items() if part != stem)]
        sizes = map(sys.getsizeof, itertools.chain(new, map(self.known.__getitem__, new)))
        self.held += sum(sizes) + 100 * len(new)  # The last is for the entries themselves.

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        for text in texts:
            parts = text.replace("\n", " ").split(" ")
            new = {p for p in parts if p not in self.known}
            if new:
                if self.held > CACHE_BYTES:
                    self.known.clear()
                    self.held = 0
                    new = set(parts)
                self._learn(new)
            yield b"".join([self.known[p] for p in parts])


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words that its earlier tasks met."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents' pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``definition`` is the tokenizer's JSON text. A document is its ids and
    :data:`SEPARATOR`; only one longer than ``length`` is cut, every ``length`` ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _worker_tokenizer(shared.value)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"], tokenizer.ids(batch["text"])):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length by best-fit decreasing, and the number of bins.

    ``room`` has the open bins by free space; a number with a bit for each free
    space at hand finds the tightest fit without a search.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(size + 1)]
    open_room, count = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = open_room >> need
        if fits:
            free = need + (fits & -fits).bit_length() - 1
            chosen = room[free].pop()
            if not room[free]:
                open_room ^= 1 << free
        else:
            free, chosen, count = size, count, count + 1
        bins[i], offsets[i] = chosen, size - free
        if free > need:
            room[free - need].append(chosen)
            open_room |= 1 << (free - need)
    return bins, offsets, count


def fewest_bins(lengths: np.ndarray, size: int) -> int:
    """A lower bound on the bins that any packing of ``lengths`` needs.

    The largest total of dual feasible functions: the identity; for each
    threshold t up to half a bin, lengths below t as nothing and lengths above
    ``size`` - t as a full bin; and for small k, lengths rounded down to k-ths of
    a bin after scaling by k + 1.
    """
    counts = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    x = np.arange(size + 1)
    many, mass = np.cumsum(counts), np.cumsum(counts * x)
    t = np.arange(0, size // 2 + 1)
    below = np.where(t > 0, mass[t - 1], 0)
    totals = [size * (many[-1] - many[size - t]) + mass[size - t] - below]
    best = int(-(-totals[0].max() // size))
    for k in range(1, 20):
        scaled = (k + 1) * x
        value = np.where(scaled % size == 0, x * k, scaled // size * size)
        best = max(best, int(-(-int((counts * value).sum()) // (k * size))))
    return best


def _packed(pieces: DataFrame, turn: int, length: int) -> DataFrame:
    """Each partition packed by itself; ``certified`` if it can't be done in fewer sequences."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets, count = best_fit(lengths, length)
        base = (turn << 52) + (TaskContext.get().partitionId() << 32)
        yield rows.assign(sequence_id=bins + base, offset=offsets, certified=count == fewest_bins(lengths, length))

    return settle(pieces.mapInPandas(pack, PACKED))


def pack_sequences(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of ``length``.

    Each partition packs its pieces best-fit decreasing and compares its count
    with a lower bound. Where they are equal the partition is done. The others
    release their pieces, which are dealt out anew, and pack again, as long as
    that saves sequences. All pieces stay; an empty table gives no rows.
    """
    packed = _packed(settle(pieces), 0, length)
    done = packed.where("certified")
    rest = packed.where("NOT certified")
    sequences = rest.select("sequence_id").distinct().count()
    for turn in itertools.count(1):
        if not sequences:
            break
        tasks = 1 + rest.count() // PIECES_PER_TASK
        mixed = rest.drop("sequence_id", "offset", "certified").repartition(
            tasks, F.xxhash64("doc_id", "piece", F.lit(turn)))
        again = _packed(mixed, turn, length)
        used = again.select("sequence_id").distinct().count()
        if used >= sequences:
            break
        done = done.union(again.where("certified"))
        rest = again.where("NOT certified")
        sequences = rest.select("sequence_id").distinct().count()
    return done.union(rest).drop("certified")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """All documents (``doc_id``, ``text``) packed into sequences of at most ``length`` ids.

    One row per piece: those of :func:`token_pieces`, ``sequence_id`` and
    ``offset``. Null texts count as empty and are the separator alone. Repeated
    rows are packed each; other columns are not looked at.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    return pack_sequences(token_pieces(docs, definition, length=length), length)
