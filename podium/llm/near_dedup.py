"""Near-duplicate texts by ProbMinHash signatures over word shingles.

1. Every text gets a signature whose registers agree between two texts with
   the probability of their Jaccard similarity. Groups of registers are its
   bands; texts that share a band are candidates.
2. Candidates are verified by the exact Jaccard similarity of their shingles.
3. Verified links join texts into classes. In a bucket of texts that share a
   band, each is first compared with one pivot. Pairs in one class by then need
   no comparison. All others of the bucket are compared, so no link is lost to
   its size: as pairs of rows in a small bucket, and in a large one in blocks of
   texts inside a task, which returns only links that join classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.codes import mixed, shingles, sliced
from podium.llm.storage import settle

WORDS = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares none of 24 bands once in 1,500 times.
BANDS, ROWS = 24, 6
#: Registers that a pair at the least similarity agrees in, but for once in 1,500 times (as with the bands).
AGREEING = 100
#: Rows of the largest bucket whose pairs are made as rows.
SMALL_BUCKET = 32
#: Texts and shingles in a block of a larger bucket, on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 400_000
_UNIT = 2.0**-53


def signatures(hashes: np.ndarray, ends: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash signatures of many texts at once, one row per text.

    ``hashes`` has the shingles of all texts and ``ends`` where each text's
    begin and end. Each different shingle counts once, as in the similarity that
    candidates are verified by. It arrives at random registers at exponentially
    distributed intervals; a register keeps the earliest arrival. A shingle is
    done when its next arrival is later than all registers of its text.
    """
    texts = len(ends) - 1
    owner = np.repeat(np.arange(texts), np.diff(ends))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]

    best = np.full(texts * registers, np.inf)
    held = np.zeros(texts * registers, np.uint64)
    time, state = np.zeros(len(hashes)), hashes
    while len(hashes):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT)
        at = owner * registers + (mixed(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, at, time)
        won = best[at] == time
        held[at[won]] = hashes[won]
        on = time < best.reshape(texts, registers).max(axis=1)[owner]
        hashes, owner, time, state = hashes[on], owner[on], time[on], state[on]
    return held.reshape(texts, registers)


def _banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in sliced(texts):
            hashes, ends = shingles(texts[a:b], WORDS)
            found = signatures(hashes, ends, BANDS * ROWS).reshape(b - a, BANDS, ROWS)
            # A register's number and seven bits of what it holds.
            sketch = (np.arange(BANDS * ROWS) * 128 + (found & np.uint64(127)).astype(np.int64).reshape(b - a, -1)).astype(np.int16)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS))
            for r in range(ROWS):
                keys = mixed(keys * np.uint64(31) + found[:, :, r])
            some = np.diff(ends) > 0
            yield pd.DataFrame({
                "id": batch["id"].iloc[a:b].to_numpy(),
                "digest": batch["digest"].iloc[a:b].to_numpy(),
                "bands": [row if s else [] for row, s in zip(keys.view(np.int64), some)],
                "sketch": list(sketch),
            })


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in sliced(texts):
            hashes, ends = shingles(texts[a:b], WORDS)
            sets = [np.unique(hashes[ends[i] : ends[i + 1]]).view(np.int64) for i in range(b - a)]
            yield pd.DataFrame({"id": batch["id"].iloc[a:b].to_numpy(), "shingles": sets})


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets have at least this Jaccard similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    sizes = F.least(F.size("sa"), F.size("sb")) >= similarity * F.greatest(F.size("sa"), F.size("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(left, "a").join(right, "b").where(sizes)
        .where(both >= similarity * (F.size("sa") + F.size("sb") - both)).select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """Every linked node (``id``) with the smallest node it is connected to (``label``).

    Labels spread over links and then jump to their label's label, so the
    rounds grow with the logarithm of the longest chain.
    """
    both = settle(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct())
    labels = settle(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label"))
                    .select("id", F.least("id", "label").alias("label")))
    while True:
        spread = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("near"))
        nearer = settle(labels.join(spread, F.col("id") == F.col("a")).select(
            "id", F.least("label", "near").alias("label"), F.col("label").alias("was")))
        jump = nearer.select(F.col("id").alias("via"), F.col("label").alias("next"))
        jumped = settle(nearer.join(jump, F.col("label") == F.col("via")).select(
            "id", F.least("label", "next").alias("label"), (F.least("label", "next") != F.col("was")).alias("moved")))
        labels = jumped.select("id", "label")
        if not jumped.where("moved").head(1):
            return labels


def open_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets that ``links`` don't join into one class.

    In each bucket, the texts outside its largest class (``main``) are to be compared
    with all others, so a bucket of copies that are linked already costs nothing.
    ``n`` is the size of the bucket.
    """
    labels = connected(links)
    named = settle(members.select("key", "id").join(labels, "id", "left").select(
        "key", "id", F.coalesce("label", "id").alias("label")))
    classes = named.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    main = classes.groupBy("key").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("classes"), F.sum("n").alias("n"))
    return settle(named.join(settle(main.where("classes > 1 AND n > 2").drop("classes")), "key"))


def remaining_pairs(open_rows: DataFrame) -> DataFrame:
    """Pairs of small buckets that may be similar but aren't in one class."""
    outside = open_rows.where("label != main").select("key", F.struct("id", "label", "sketch", "bands").alias("x"))
    every = open_rows.select(F.col("key").alias("other_key"), F.struct("id", "label", "main", "sketch", "bands").alias("y"))
    once = (F.col("y.label") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    alike = F.size(F.array_intersect("x.sketch", "y.sketch")) >= AGREEING
    # A pair that shares several buckets is taken from one of them.
    here = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("key")
    found = outside.join(every, (F.col("key") == F.col("other_key")) & (F.col("x.label") != F.col("y.label")) & once & alike & here)
    return found.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``."""
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, (start, start + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], number[a:b] - start] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total


def block_links(open_rows: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between classes within large buckets, one for each two classes and two blocks that have any."""
    rows = open_rows.join(sets, "id")
    texts, shingles_ = F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES)
    blocks = rows.groupBy("key").agg(F.greatest(texts, shingles_).cast("int").alias("blocks"))
    placed = rows.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["key", "id", "label", F.col("label") != F.col("main"), "bands", "shingles"]
    names = ["key", "id", "label", "outside", "bands", "shingles", "x_block", "y_block", "is_x"]
    x = placed.where("label != main").select(*columns, "block", "other", F.lit(True)).toDF(*names)
    y = placed.select(*columns, "other", "block", F.lit(False)).toDF(*names)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        x, y = group[group["is_x"]], group[~group["is_x"]]
        if not len(x) or not len(y):
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        first = np.full((len(x), len(y)), np.iinfo(np.int64).max)
        for p, q in zip(np.stack(x["bands"]).T, np.stack(y["bands"]).T):
            np.minimum(first, p[:, None], out=first, where=p[:, None] == q)
        ids, others = x["id"].to_numpy()[:, None], y["id"].to_numpy()
        wanted = (first == group["key"].iloc[0]) & (x["label"].to_numpy()[:, None] != y["label"].to_numpy())
        wanted &= ~y["outside"].to_numpy(bool) | (ids < others)
        if not wanted.any():
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        both = shared_counts(x["shingles"].tolist(), y["shingles"].tolist())
        size = x["shingles"].map(len).to_numpy()[:, None] + y["shingles"].map(len).to_numpy()
        i, j = np.nonzero(wanted & (both >= similarity * (size - both)))
        found = pd.DataFrame({"a": x["id"].to_numpy()[i], "b": y["id"].to_numpy()[j], "p": x["label"].to_numpy()[i], "q": y["label"].to_numpy()[j]})
        return found.drop_duplicates(["p", "q"])[["a", "b"]]

    return x.unionByName(y).groupBy("key", "x_block", "y_block").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with its class: ``id_col``, ``class_id`` (its smallest id), ``kept``.

    Documents are in one class if a chain of links joins them: equal texts, or a
    Jaccard similarity of five-word shingles of at least ``similarity``. A text
    of fewer words is one shingle. Words are compared in lower case and without
    punctuation. Equal texts are represented by one of
    them from the start, so copies cost no comparisons. Null texts count as
    empty, and empty texts as equal; texts without any word are otherwise alone.
    Rows repeated with id and text share a class; rows without an id are left out.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), text.alias("text")).where("id IS NOT NULL")
    banded = settle(texts.select("id", F.md5("text").alias("digest"), "text").mapInPandas(
        _banded, "id bigint, digest string, bands array<bigint>, sketch array<smallint>"))
    same = settle(banded.groupBy("digest").agg(F.min("id").alias("first")))
    copies = banded.select("id", "digest").join(same, "digest").select("id", "first")

    keys = banded.join(same.select("first"), F.col("id") == F.col("first")).select("id", F.explode("bands").alias("key"))
    keys = settle(keys.distinct())
    pivots = settle(keys.groupBy("key").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = settle(keys.join(pivots, "key").select("key", "id", "pivot"))
    wanted = settle(members.select(F.col("id").alias("member")).distinct())
    sets = settle(texts.join(wanted, F.col("id") == F.col("member")).select("id", "text").mapInPandas(
        _shingled, "id bigint, shingles array<bigint>"))

    pairs = settle(members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct())
    links = settle(verified(pairs, sets, similarity))
    sketches = banded.select("id", "sketch", "bands").join(wanted, F.col("id") == F.col("member")).drop("member").dropDuplicates(["id"])
    open_rows = settle(open_members(members, links).join(sketches, "id"))
    rest = settle(remaining_pairs(open_rows.where(F.col("n") <= SMALL_BUCKET)).join(pairs, ["a", "b"], "left_anti"))
    links = links.union(verified(rest, sets, similarity))
    links = settle(links.union(block_links(open_rows.where(F.col("n") > SMALL_BUCKET).drop("sketch"), sets, similarity)))
    labels = connected(links).select(F.col("id").alias("node"), "label")
    classed = copies.join(labels, F.col("first") == F.col("node"), "left").select(
        "id", F.coalesce("label", "first").alias("class_id"))
    return classed.select(F.col("id").alias(id_col), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))
