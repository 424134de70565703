"""Scoring texts for toxicity by the character n-grams of their words.

Each n-gram has a learned vector. A word is the mean of its n-grams' vectors,
so a misspelling that was never seen is close to the word it is made from. A
linear softmax over that mean says how toxic a word is, and a text is as toxic
as its most toxic word, however long it is. Vectors and softmax are trained
together on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.codes import coded, grams, sliced, word_hashes

#: Lengths of the n-grams; a word's ends count as characters.
SIZES = (3, 4, 5)
BUCKETS, WIDTH = 1 << 17, 8
#: Labelled texts of each label that are trained on at most.
TRAINING_TEXTS = 1_200
#: Words of harmless texts in each round: the most toxic so far, and others.
HARD_WORDS, OTHER_WORDS = 10_000, 30_000
ROUNDS, STEPS, RATE = 3, 25, 0.3


class Model(NamedTuple):
    """What scoring needs: each n-gram's share in the logit, and the text logit's scale and shift."""

    logits: np.ndarray
    scale: float
    shift: float


class Words:
    """All words of some texts: where they stand, and whose they are."""

    def __init__(self, texts: list[str]):
        self.codes, starts = coded(texts)
        self.lengths = np.diff(starts)
        space = self.codes == 32
        self.first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        self.last = np.flatnonzero(~space[:-1] & space[1:]) + 1
        self.hashes, self.begin = word_hashes(self.codes, starts)
        self.buckets = {n: (grams(self.codes, n) % np.uint64(BUCKETS)).astype(np.int32) for n in SIZES}

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of the given words in a row, and how many each has."""
        first, last = self.first[words], self.last[words]
        found, owner = [], []
        for n in SIZES:
            count = np.maximum(last - first + 3 - n, 0)
            at = np.arange(count.sum()) + np.repeat(first - 1 - (np.cumsum(count) - count), count)
            found.append(self.buckets[n][at])
            owner.append(np.repeat(np.arange(len(words)), count))
        owners = np.concatenate(owner)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(found)[order], np.bincount(owners, minlength=len(words))

    def odds(self, toxic: np.ndarray) -> np.ndarray:
        """How much likelier each n-gram is in toxic texts than in others, as a logarithm."""
        ends = np.concatenate(([0], np.cumsum(self.lengths)))
        both = np.zeros((2, BUCKETS))
        for buckets in self.buckets.values():
            for text, label in enumerate(toxic):
                both[0 if label else 1, np.unique(buckets[ends[text] : ends[text + 1]])] += 1
        return np.log((both[0] + 1) / (toxic.sum() + 2)) - np.log((both[1] + 1) / ((1 - toxic).sum() + 2))

    def logits(self, by_gram: np.ndarray) -> np.ndarray:
        """Mean of the words' n-gram logits."""
        total, count = np.zeros(len(self.first)), np.zeros(len(self.first))
        for n in SIZES:
            summed = np.concatenate(([0.0], np.cumsum(by_gram[self.buckets[n]], dtype=np.float64)))
            some = self.last - self.first + 3 > n
            first, last = self.first[some] - 1, self.last[some] + 2 - n
            total[some] += summed[last] - summed[first]
            count[some] += last - first
        return total / np.maximum(count, 1)

    def greatest(self, logits: np.ndarray) -> np.ndarray:
        """The largest word logit of each text; -inf for one without words."""
        out = np.full(len(self.begin) - 1, -np.inf)
        some = np.diff(self.begin) > 0
        if some.any():
            out[some] = np.maximum.reduceat(logits, self.begin[:-1][some])
        return out


def _fitted(ids: np.ndarray, count: np.ndarray, toxic: np.ndarray, weight: np.ndarray, vectors: np.ndarray, softmax: np.ndarray) -> None:
    """Improve n-gram ``vectors`` and ``softmax`` in place by full-batch Adagrad steps."""
    starts, share = np.cumsum(count) - count, 1 / np.repeat(count, count)
    used, ids = np.unique(ids, return_inverse=True)
    target = np.stack((1 - toxic, toxic), axis=1)
    seen, seen_softmax = np.full((len(used), WIDTH), 1e-8), np.full(softmax.shape, 1e-8)
    local = vectors[used]
    for _ in range(STEPS):
        by_gram = local[ids]
        by_gram *= share[:, None]
        means = np.add.reduceat(by_gram, starts, axis=0)
        scores = means @ softmax
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (scores / scores.sum(axis=1, keepdims=True) - target) * weight[:, None]
        by_gram = np.repeat((error @ softmax.T) / count[:, None], count, axis=0)
        slope = np.stack([np.bincount(ids, by_gram[:, d], len(used)) for d in range(WIDTH)], axis=1)
        slope_softmax = means.T @ error
        seen += slope**2
        seen_softmax += slope_softmax**2
        local -= RATE * slope / np.sqrt(seen)
        softmax -= RATE * slope_softmax / np.sqrt(seen_softmax)
    vectors[used] = local


def train(texts: list[str], toxic: np.ndarray, seed: int = 7) -> Model:
    """A model of texts labelled toxic (1) or not (0).

    Labels belong to texts, not words. Each round takes the most toxic word of
    each toxic text as toxic and all words of other texts as harmless. Before
    the first, an n-gram is as toxic as the texts it occurs in. Every fifth text is
    kept back to find the logit from which a text counts as toxic.
    """
    rng = np.random.default_rng(seed)
    vectors, softmax = rng.normal(0, 0.1, (BUCKETS, WIDTH)), rng.normal(0, 0.1, (WIDTH, 2))
    toxic = np.asarray(toxic, np.float64)
    if not len(texts) or toxic.min() == toxic.max():
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 4.0 if len(texts) and toxic.max() else -4.0)
    back = np.arange(len(texts)) % 5 == 4
    if back.any() and toxic[back].min() < toxic[back].max() and toxic[~back].min() < toxic[~back].max():
        kept, kept_toxic = [t for t, b in zip(texts, back) if b], toxic[back]
        texts, toxic = [t for t, b in zip(texts, back) if not b], toxic[~back]
    else:
        kept, kept_toxic = texts, toxic
    words = Words(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.begin))
    _, example, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
    pairs = np.unique(text_of * len(example) + kind)
    in_texts = np.bincount(pairs % len(example), minlength=len(example))
    in_toxic = np.bincount(pairs % len(example), toxic[pairs // len(example)], len(example))
    harmless = np.flatnonzero(in_toxic < in_texts)

    by_gram = words.odds(toxic)
    for _ in range(ROUNDS):
        logits = words.logits(by_gram)
        worst = words.greatest(logits)
        top = np.unique(kind[(logits == worst[text_of]) & (toxic[text_of] == 1)])
        top = top[in_toxic[top] > 0.8 * in_texts[top]]
        hard = harmless[np.argsort(-logits[example[harmless]])[:HARD_WORDS]]
        safe = np.setdiff1d(np.union1d(hard, rng.permutation(harmless)[:OTHER_WORDS]), top)
        chosen = np.concatenate((top, safe))
        goal = np.concatenate((np.ones(len(top)), np.zeros(len(safe))))
        if not len(chosen):
            continue
        weight = np.where(goal > 0.5, 0.5 / max(1, (goal > 0.5).sum()), 0.5 / max(1, (goal <= 0.5).sum()))
        ids, count = words.grams_of(example[chosen])
        _fitted(ids, count, goal, weight, vectors, softmax)
        by_gram = vectors @ (softmax[:, 1] - softmax[:, 0])

    words = Words(kept)
    worst = words.greatest(words.logits(by_gram))
    return Model(by_gram.astype(np.float32), *_calibrated(worst[np.isfinite(worst)], kept_toxic[np.isfinite(worst)]))


def _calibrated(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn a text's largest word logit into a probability of the label.

    The score is one half where the fewest training texts fall on the wrong side.
    """
    order = np.argsort(logits)
    x, y = logits[order], toxic[order]
    wrong = np.concatenate(([0], np.cumsum(y))) + np.concatenate((np.cumsum((1 - y)[::-1])[::-1], [0]))
    cuts = np.concatenate(([x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]))
    best = np.flatnonzero(wrong == wrong.min())
    cut = cuts[best[len(best) // 2]]
    spread = max(1e-6, np.abs(x - cut).mean())
    return 3 / spread, -3 * cut / spread


def scores(model: Model, texts: list[str]) -> np.ndarray:
    """Each text's score from 0 to 1; 0 for one without words."""
    words = Words(texts)
    worst = words.greatest(words.logits(model.logits)) if len(words.first) else np.full(len(texts), -np.inf)
    found = np.where(np.isfinite(worst), worst, 0) * model.scale + model.shift
    return np.where(np.isfinite(worst), 1 / (1 + np.exp(-np.clip(found, -500, 500))), 0.0)


def trained_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """A model of at most :data:`TRAINING_TEXTS` labelled documents of each label.

    ``labels`` has ``doc_id`` and ``toxic``. Documents are chosen by a hash of
    their id, so the choice is the same on every run. Null texts, labels and ids
    are left out.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    parts = []
    for label in (0, 1):
        ids = known.where(F.col("toxic") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(2 * TRAINING_TEXTS)
        parts.append(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
                     .where("text IS NOT NULL").join(F.broadcast(ids), F.col("id") == F.col("labelled"))
                     .orderBy(F.xxhash64("id"), "text").limit(TRAINING_TEXTS).select("text", "toxic"))
    rows = parts[0].union(parts[1]).toPandas()
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_texts(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with each text's score from 0 to 1 in ``score_col``; 0.5 and more is toxic.

    Null and empty texts score 0. Every row stays, in place; a column of the
    input named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series(np.concatenate([scores(shared.value, texts[a:b]) for a, b in sliced(texts)] or [np.zeros(0)]))

    return docs.withColumn(score_col, scored(F.col(f"`{text_col}`").cast("string")))
