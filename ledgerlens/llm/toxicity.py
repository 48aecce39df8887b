"""Toxicity scores from a small convolutional text classifier, trained in Spark tasks.

A word is the sum of three hashed embeddings: of the word and of its first four
and six bytes, which also carry inflected and unseen words. Filters of several
widths slide over the words, each keeps its strongest response in the text
(max pooling), and a logistic unit turns those into a score between 0 and 1.
Responses are pooled part by part, so a text of any length is scored whole.

All labelled documents are learned from. In each round every task improves the
classifier on its own documents; then the tasks' changes are averaged.
"""

from __future__ import annotations

import copy
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlens.llm.staging import StageFolder
from ledgerlens.llm.wordhash import word_hashes

#: Passes over the labelled documents at most, and the share of them that must still have taught something for another pass.
ROUNDS, UNSETTLED = 12, 0.05
#: Distance from its label up to which a score is good enough to learn nothing from the document.
MARGIN = 0.1
#: Labelled documents for which another task learns alongside, up to :data:`TASKS`; more documents make longer tasks.
PER_TASK, TASKS = 5000, 64
#: Score from which on a document counts as toxic.
THRESHOLD = 0.7
#: Cuts between which a language's threshold is chosen.
CUTS = np.round(np.linspace(0.05, 0.95, 19), 2)

_BUCKET_BITS, _SIZE, _WIDTHS, _FILTERS = 16, 12, (1, 2, 3), 8
_PREFIXES = (4, 6)
_FIRST_SQUARE = np.float32(1e-2)
_PART = 1 << 15
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def features(text: str | None) -> np.ndarray:
    """Embedding rows of each word: for the word and for its two prefixes."""
    data = (text or "").lower().encode().translate(None, _PUNCTUATION)
    rows = [(h >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64) for h in word_hashes(data, _PREFIXES)]
    return np.stack([r + (i << _BUCKET_BITS) for i, r in enumerate(rows)], axis=1)


class TextClassifier:
    """Embeddings, filters and output weights, with scoring and one training step."""

    def __init__(self):
        rng = np.random.default_rng(11)
        self.embedding = rng.normal(0, 0.1, ((1 + len(_PREFIXES)) << _BUCKET_BITS, _SIZE)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w * _SIZE, _FILTERS)).astype(np.float32) for w in _WIDTHS]
        self.offsets = [np.zeros(_FILTERS, np.float32) for _ in _WIDTHS]
        self.weights = rng.normal(0, 0.3, len(_WIDTHS) * _FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        # Sums of squared gradients; an embedding has one for all its numbers.
        self.squares = [np.full((len(self.embedding), 1), _FIRST_SQUARE), *[np.full(x.shape, _FIRST_SQUARE) for x in self.values[1:]]]

    def __reduce__(self):
        # Most embeddings are as they began unless there are very many documents; these are not sent around.
        rows = np.flatnonzero(self.squares[0] != _FIRST_SQUARE)
        return _restored, (rows, [x[rows] for x in (self.embedding, self.squares[0])], self.values[1:], self.squares[1:])

    @property
    def values(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.offsets, self.weights, self.bias]

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter and the word where its window starts."""
        longest = max(_WIDTHS)
        best = np.full((len(_WIDTHS), _FILTERS), -np.inf, np.float32)
        at = np.zeros((len(_WIDTHS), _FILTERS), np.int64)
        # One row for each filter and word of its window.
        weights = np.concatenate([f.reshape(-1, _SIZE, _FILTERS).transpose(0, 2, 1).reshape(-1, _SIZE) for f in self.filters])
        for start in range(0, max(1, len(rows)), _PART):
            part = rows[start : start + _PART + longest - 1]
            # Windows may reach past the last word, where words are zero.
            words = np.zeros((len(part) + longest, _SIZE), np.float32)
            for column in part.T:
                words[: len(part)] += self.embedding.take(column, axis=0)
            out, row = weights @ words.T, 0
            n = max(1, min(_PART, len(part)))
            for i, width in enumerate(_WIDTHS):
                response = out[row : row + _FILTERS, :n]
                for k in range(1, width):
                    response = response + out[row + k * _FILTERS : row + (k + 1) * _FILTERS, k : k + n]
                row += width * _FILTERS
                top = response.argmax(axis=1)
                value = response[np.arange(_FILTERS), top]
                at[i] = np.where(value > best[i], top + start, at[i])
                best[i] = np.maximum(best[i], value)
        return best, at

    def _output(self, hidden: np.ndarray) -> float:
        z = hidden.ravel() @ self.weights + self.bias[0]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def score(self, rows: np.ndarray) -> float:
        best, _ = self.pooled(rows)
        return self._output(np.tanh(best + self.offsets))

    def learn(self, rows: np.ndarray, label: int, weight: float, rate: float = 0.08) -> bool:
        """One Adagrad step on one document, unless its score is near its label already; whether there was one."""

        def step(i: int, grad: np.ndarray, where=...):
            value, square = self.values[i], self.squares[i]
            square[where] += grad * grad if i else (grad * grad).mean(axis=1, keepdims=True)
            value[where] -= rate * grad / np.sqrt(square[where])

        best, at = self.pooled(rows)
        hidden = np.tanh(best + self.offsets)
        error = np.float32(self._output(hidden) - label)
        if abs(error) < MARGIN:
            return False
        error *= np.float32(weight)
        back = (error * self.weights).reshape(hidden.shape) * (1 - hidden * hidden)
        step(-2, error * hidden.ravel())
        step(-1, np.full(1, error))
        for j, width in enumerate(_WIDTHS):
            words = at[j][:, None] + np.arange(width)
            inside = words < len(rows)
            if not inside.any():
                continue
            own = rows[np.minimum(words, len(rows) - 1)]
            vectors = self.embedding[own].sum(axis=2) * inside[..., None]
            to_words = (back[j][:, None] * self.filters[j].T).reshape(_FILTERS, width, _SIZE)
            step(1 + j, (vectors.reshape(_FILTERS, -1) * back[j][:, None]).T)
            step(1 + len(_WIDTHS) + j, back[j])
            touched, place = np.unique(own[inside], return_inverse=True)
            grad = np.zeros((len(touched), _SIZE), np.float32)
            np.add.at(grad, place.reshape(-1), np.repeat(to_words[inside], own.shape[2], axis=0))
            step(0, grad, touched)
        return True

    def changes(self, before: TextClassifier) -> list[tuple[np.ndarray, np.ndarray]]:
        """Of each array, the rows that changed since ``before`` and what was added to their values and squares, with a one."""
        out = []
        for new, old, square, old_square in zip(self.values, before.values, self.squares, before.squares):
            rows = np.flatnonzero((square != old_square).reshape(len(square), -1).any(axis=1))
            added = [(x[rows] - y[rows]).reshape(len(rows), x[:1].size) for x, y in ((new, old), (square, old_square))]
            out.append((rows, np.hstack([*added, np.ones((len(rows), 1), np.float32)])))
        return out

    def apply(self, changes: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Add to each row the mean change of the tasks that changed it, given the sums of their :meth:`changes`."""
        for value, square, (rows, added) in zip(self.values, self.squares, changes):
            mean = added[:, :-1] / added[:, -1:]
            size = value[:1].size
            value[rows] += mean[:, :size].reshape(value[rows].shape)
            square[rows] += mean[:, size:].reshape(square[rows].shape)


def _restored(rows, embeddings, values, squares) -> TextClassifier:
    model = TextClassifier()
    model.embedding[rows], model.squares[0][rows] = embeddings
    for own, value in zip([*model.values[1:], *model.squares[1:]], [*values, *squares]):
        own[...] = value
    return model


def summed(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of two tables that list only some rows."""
    rows = np.union1d(a[0], b[0])
    out = np.zeros((len(rows), a[1].shape[1]), np.float32)
    for own, added in (a, b):
        out[np.searchsorted(rows, own)] += added
    return rows, out


def best_threshold(scores: Iterable[float], labels: Iterable[int], counts: Iterable[int]) -> float:
    """The cut with the best F1; the usual one if it does no worse or a class is missing.

    ``counts`` says how many documents have each score and label.
    """
    scores, labels, counts = np.asarray(scores), np.asarray(labels), np.asarray(counts)
    if labels.min(initial=1) == labels.max(initial=0):
        return THRESHOLD

    def f1(cut: float) -> float:
        hit = scores >= cut
        return 2 * counts[hit & (labels == 1)].sum() / max(1, counts[hit].sum() + counts[labels == 1].sum())

    return max([THRESHOLD, *CUTS], key=f1)


def _filter_by_labels(n: int) -> dict[str, str]:
    """Settings with which Spark filters texts by a Bloom filter of their ``n`` labels before it shuffles them.

    The filter grows with the labels up to 8 MB. Beyond that it lets more texts
    pass that have no label; the join leaves these out. The labels themselves
    are never sent to all tasks.
    """
    bloom = "spark.sql.optimizer.runtime.bloomFilter"
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        f"{bloom}.enabled": "true",
        f"{bloom}.applicationSideScanSizeThreshold": "0",
        f"{bloom}.creationSideThreshold": str(1 << 50),
        f"{bloom}.expectedNumItems": str(max(1, n)),
        f"{bloom}.numBits": str(max(64, 10 * n)),
    }


def labelled_documents(docs: DataFrame, labels: DataFrame, folder: StageFolder | None = None) -> DataFrame:
    """``(lang, label, half, words)`` of every labelled document, dealt to the tasks that learn from them.

    ``half`` is 0 or 1 by a hash of the id, ``words`` the packed :func:`features`.
    With ``folder`` they are written there as ``words`` before they are dealt, which
    releases the texts' shuffle files first.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        # The leading bits only say which column it is.
        return pd.Series([features(t).astype(np.uint16).tobytes() for t in texts])

    known = labels.select("doc_id", "toxic").distinct()
    if folder:
        known = folder.write("labels", known)
    usable = known.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    n = usable.count()
    tasks = min(TASKS, 1 + n // PER_TASK)
    order = F.xxhash64("doc_id")
    words = (
        docs.select("doc_id", "lang", "text")
        # Only the labels are held in memory; sorting all texts would spill them.
        .join(usable.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "lang", "label", F.pmod(order, F.lit(2)).cast("int").alias("half"), packed("text").alias("words"))
    )
    if folder:
        words = folder.write("words", words, _filter_by_labels(n))
        folder.drop("labels")
    return words.repartition(tasks, "doc_id").sortWithinPartitions(order, "doc_id").drop("doc_id")


def _unpacked(words: bytes) -> np.ndarray:
    columns = 1 + len(_PREFIXES)
    return np.frombuffer(words, np.uint16).reshape(-1, columns) + (np.arange(columns) << _BUCKET_BITS)


#: The half that each of the classifiers trained together does not learn from.
_LEFT_OUT = (None, 0, 1)
#: Tables of changes travel in blocks of so many rows, which different tasks add up.
_BLOCK = 1 << 12
_CHANGES = "change int, block int, rows binary, added binary"


def _summed_changes(learned: DataFrame, folder: StageFolder) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The sum of each table of changes over all tasks, given blocks of their rows; leaves no shuffle files behind."""

    def total(key: tuple[int, int], blocks: pd.DataFrame) -> pd.DataFrame:
        rows, added = reduce(summed, map(_block, blocks["rows"], blocks["added"]))
        return pd.DataFrame({"change": [key[0]], "block": [key[1]], "rows": [rows.tobytes()], "added": [added.tobytes()]})

    sums = folder.write("changes", learned.groupBy("change", "block").applyInPandas(total, _CHANGES)).collect()
    folder.drop("changes")
    found = defaultdict(list)
    for change, _, rows, added in sorted(sums):
        found[change].append(_block(rows, added))
    return {change: tuple(map(np.concatenate, zip(*blocks))) for change, blocks in found.items()}


def _block(rows: bytes, added: bytes) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(rows, np.int64)
    return rows, np.frombuffer(added, np.float32).reshape(len(rows), -1)


def _round(documents: RDD[Row], models: list[TextClassifier], weights: dict[int, float], folder: StageFolder) -> float:
    """Improve ``models`` by one pass over the documents; of how many the first one learned."""
    shared = documents.context.broadcast(models)

    def learned(rows: Iterable[Row]):
        own, learned_from = copy.deepcopy(shared.value), [0] * len(models)
        for row in rows:
            words = _unpacked(row.words)
            for i, left_out in enumerate(_LEFT_OUT):
                if row.half != left_out:
                    learned_from[i] += own[i].learn(words, row.label, weights[row.label])
        count = np.zeros(1, np.int64), np.full((1, 1), learned_from[0], np.float32)
        changes = [change for model, before in zip(own, shared.value) for change in model.changes(before)]
        for i, (at, added) in enumerate([count, *changes]):
            for block in np.unique(at // _BLOCK):
                inside = at // _BLOCK == block
                yield i, int(block), at[inside].tobytes(), added[inside].astype(np.float32).tobytes()

    sums = _summed_changes(documents.mapPartitions(learned).toDF(_CHANGES), folder)
    none, n = (np.zeros(0, np.int64), np.zeros((0, 1), np.float32)), len(models[0].values)
    for i, model in enumerate(models):
        model.apply([sums.get(1 + i * n + k, none) for k in range(n)])
    shared.destroy()
    return float(sums[0][1][0, 0])


def train(docs: DataFrame, labels: DataFrame) -> tuple[TextClassifier, dict[str | None, float]]:
    """The classifier, fitted on all labelled documents, and each language's threshold.

    Thresholds rest on all of them too: two more classifiers learn from one half
    each and score the other. Only classifiers and counts reach the driver.
    """
    folder = StageFolder(docs.sparkSession, "labelled-documents")
    documents = folder.write("dealt", labelled_documents(docs, labels, folder)).coalesce(TASKS).rdd
    folder.drop("words")
    if documents.isEmpty():
        return TextClassifier(), {}
    models = [TextClassifier() for _ in _LEFT_OUT]
    sizes = documents.map(lambda row: row.label).countByValue()
    # Both classes weigh the same.
    weights = {label: 0.5 * sum(sizes.values()) / n for label, n in sizes.items()}
    for _ in range(ROUNDS):
        if _round(documents, models, weights, folder) < UNSETTLED * sum(sizes.values()):
            break

    shared = documents.context.broadcast(models[1:])
    bounds = np.array([0, *CUTS])

    def judged(row: Row):
        score = shared.value[row.half].score(_unpacked(row.words))
        return row.lang, row.label, float(bounds[np.searchsorted(bounds, score, "right") - 1])

    # At most one count for each language, label and cut.
    counts = documents.map(judged).countByValue()
    folder.drop("dealt")
    shared.destroy()
    thresholds = {}
    for lang in {lang for lang, _, _ in counts}:
        own = [(score, label, n) for (of, label, score), n in counts.items() if of == lang]
        thresholds[lang] = best_threshold(*zip(*own))
    return models[0], thresholds


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``score``, ``predicted`` and the verdict by language.

    The score depends on the text alone. ``predicted`` is 1 from
    :data:`THRESHOLD` on; ``toxic_for_lang`` uses the threshold calibrated for
    the document's language, where there is one. Null texts score like empty
    ones. Labels other than 0 and 1 are not learned from; without any labels
    all scores are meaningless but defined.
    """
    model, thresholds = train(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(features(t)) for t in texts], dtype="float64")

    cut = F.lit(THRESHOLD)
    for lang, value in thresholds.items():
        cut = F.when(F.col("lang") == lang, F.lit(float(value))).otherwise(cut)
    return (
        docs.withColumn("score", scores("text"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
        .withColumn("toxic_for_lang", F.col("score") >= cut)
        .drop("text")
    )
