"""Document quality by co-training.

Two classifiers look at different sides of a document: one at its words and
their shapes (letters, capitals, marks), the other at what is known about the
page without reading it: source, language, size and layout. Both start from the
labelled documents. Over a few rounds each scores all unlabelled documents and
labels those it is sure of; the other learns from these how often every feature
goes with either label. A part of the labelled documents is kept back to weigh
and calibrate the scores; then all documents are scored.

At most ``MOST_LABELLED`` labelled documents, drawn by a hash of their ids, go
through the driver; labels beyond that are not used. Of the unlabelled ones only
two sums per feature do, whatever their number. Every round and the scoring read
all documents once, without shuffling their texts.

Null text counts as empty, null source and language are values of their own.
Labelled ids without document are ignored; repeated rows count as often as they
occur. Without any labels all scores are 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.batches import text_slices
from inkwell.llm.rows import read_table
from inkwell.llm.text_hash import hashed_words

MOST_LABELLED = 20_000
ROUNDS = 3
#: How sure a classifier must be of a label that it passes on.
SURE = 0.98
BUCKETS = 1 << 18
#: Standard deviations by which a feature's share of positives must differ from the overall share.
TELLING = 4.0

VIEWS = ("words", "page")

#: Letters and bytes of longer characters look alike, other marks like themselves.
SHAPES = bytes(
    97 if chr(b).islower() or b >= 128 else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b for b in range(256))

Features = tuple[np.ndarray, np.ndarray]
Model = tuple[np.ndarray, float]


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> Features:
    both = np.unique(owner.astype(np.int64) * BUCKETS + values.astype(np.int64))
    return both % BUCKETS, np.searchsorted(both, np.arange(n + 1) * BUCKETS)


def word_features(texts: list[bytes | None]) -> Features:
    """Buckets of the distinct words and word shapes of every text."""
    parts = []
    for salt, source in enumerate((texts, [(t or b"").translate(SHAPES) for t in texts])):
        words, first = hashed_words(source, lower=salt == 0)
        parts.append(((words + np.uint64(salt)) % np.uint64(BUCKETS), np.repeat(np.arange(len(texts)), np.diff(first))))
    return _distinct(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), len(texts))


def page_features(texts: list[bytes | None], sources: list[str | None], languages: list[str | None]) -> Features:
    """Buckets for source, language, size and layout of every page."""
    found = []
    for text, source, language in zip(texts, sources, languages):
        text = text or b""
        size, lines = len(text), text.count(b"\n") + 1
        gaps = text.count(b" ") / max(1, size)
        packed_size = len(zlib.compress(text, 1)) / max(1, size)
        found += [f"source {source}", f"language {language}", f"size {size.bit_length()}", f"lines {lines.bit_length()}",
                  f"line {(size // lines).bit_length()}", f"gaps {gaps:.2f}", f"packed {packed_size:.1f}"]
    buckets = np.array([zlib.crc32(x.encode()) % BUCKETS for x in found], np.int64)
    return _distinct(buckets, np.repeat(np.arange(len(texts)), 7), len(texts))


def _owners(features: Features) -> np.ndarray:
    """The row that each feature belongs to."""
    return np.repeat(np.arange(len(features[1]) - 1), np.diff(features[1]))


def margins(model: Model, features: Features) -> np.ndarray:
    """Log-odds of every row, the same in whatever company it comes."""
    weights, bias = model
    return bias + np.bincount(_owners(features), weights[features[0]], len(features[1]) - 1)


def chances(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def label_counts(features: Features, labels: np.ndarray) -> np.ndarray:
    """Labelled rows and positive ones per feature; the last column counts all rows. ``labels``: 1, 0 or NaN."""
    known = ~np.isnan(labels)
    owner = _owners(features)
    seen = known[owner]
    buckets, positive = features[0][seen], labels[owner[seen]] > 0
    return np.array([np.append(np.bincount(buckets, minlength=BUCKETS), known.sum()),
                     np.append(np.bincount(buckets[positive], minlength=BUCKETS), (labels > 0).sum())], np.int64)


def fitted(features: Features, labels: np.ndarray, taught: np.ndarray, steps: int = 150, rate: float = 0.1) -> Model:
    """Logistic regression that starts from how often each feature goes with a label.

    ``taught`` are the counts that the other view passed on. They give weights also
    to features that no labelled row has; the labelled rows then correct them."""
    n, positive = label_counts(features, labels) + taught
    share = min(max(positive[-1] / max(1, n[-1]), 1e-3), 1 - 1e-3)
    telling = np.abs(positive - n * share) > TELLING * np.sqrt(n * share * (1 - share) + 1e-9)
    ratio = np.log((positive + 1) / (positive[-1] + 2)) - np.log((n - positive + 1) / (n[-1] - positive[-1] + 2))
    ratio = np.where(telling, ratio, 0)[:-1]
    use = ~np.isnan(labels)
    truth = np.where(use, labels, 0)
    scale, bias = combination(margins((ratio, 0.0), features)[use, None], labels[use])
    out = scale * ratio

    chosen = (ratio != 0)[features[0]] & use[_owners(features)]
    column, (kept, flat) = _owners(features)[chosen], np.unique(features[0][chosen], return_inverse=True)
    start = weights = out[kept]
    total = max(1, use.sum())
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        error = np.where(use, chances(bias + np.bincount(column, weights[flat], len(labels))) - truth, 0)
        slope = np.append(np.bincount(flat, error[column], len(kept)) / total + 1e-4 * (weights - start), error.sum() / total)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    out[kept] = weights
    return out, bias


def combination(scores: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of the given log-odds and a constant, by Newton's method."""
    x = np.column_stack((scores, np.ones(len(labels))))
    weights = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        # A weak pull to zero keeps the weights finite when the labels are told apart without error.
        return float(np.logaddexp(0, x @ w).sum() - labels @ (x @ w) + 0.05 * w @ w)

    for _ in range(steps):
        p = chances(x @ weights)
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), x.T @ (p - labels) + 0.1 * weights)
        while np.abs(move).max() > 1e-9 and loss(weights - move) > loss(weights):
            move = move / 2
        weights = weights - move
    return weights


def calibrated(model: Model, features: Features, labels: np.ndarray) -> Model:
    """The model with its log-odds stretched and moved to fit rows that it didn't learn from."""
    known = ~np.isnan(labels)
    scale, bias = combination(margins(model, features)[known, None], labels[known])
    return model[0] * scale, model[1] * scale + bias


def lessons(models: dict[str, Model], views: dict[str, Features], among: np.ndarray | None = None) -> np.ndarray:
    """What each view learns from the rows that the other is sure of: ``label_counts`` per view."""
    out = []
    for view, teacher in zip(VIEWS, reversed(VIEWS)):
        p = chances(margins(models[teacher], views[teacher]))
        sure = (p > SURE) | (p < 1 - SURE)
        out.append(label_counts(views[view], np.where(sure if among is None else sure & among, p > 0.5, np.nan)))
    return np.array(out)


def _sample(docs: DataFrame, labels: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """The labelled documents to learn from."""
    marked = labels.select("doc_id", *targets).dropDuplicates(["doc_id"])
    share = min(1.0, MOST_LABELLED / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int((1 << 30) * share)))
    return docs.join(F.broadcast(chosen), "doc_id")  # about MOST_LABELLED rows


def classified(docs: DataFrame, labels: DataFrame, targets: tuple[str, ...] = ("quality", "toxic")) -> DataFrame:
    """(doc_id, a probability per target) of every document."""
    docs = docs.select("doc_id", "text", "source", "lang")

    def features(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, slice, dict[str, Features]]]:
        done = 0
        for ids, texts in text_slices([batch]):
            part = slice(done, done + len(ids))
            more = [batch[name].slice(done, len(ids)).to_pylist() for name in ("source", "lang")]
            yield ids, part, {"words": word_features(texts), "page": page_features(texts, *more)}
            done += len(ids)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, part, views in features(batch):
                lists = [pa.ListArray.from_arrays(pa.array(views[v][1], pa.int32()), pa.array(views[v][0], pa.int32())) for v in VIEWS]
                marks = [batch[t].slice(part.start, len(ids)).cast(pa.float64()) for t in targets]
                yield pa.RecordBatch.from_arrays([ids, *lists, *marks], names=["doc_id", *VIEWS, *targets])

    schema = ", ".join(["doc_id long", *[f"{v} array<int>" for v in VIEWS], *[f"{t} double" for t in targets]])
    sample = _sample(docs, labels, targets).select("doc_id", "text", "source", "lang", *targets).mapInArrow(extract, schema).toArrow().sort_by("doc_id")
    views = {}
    for view in VIEWS:
        lists = sample[view].combine_chunks()
        views[view] = (lists.flatten().to_numpy().astype(np.int64), np.concatenate(([0], np.cumsum(pa.compute.list_value_length(lists).to_numpy()))))
    marks = {t: sample[t].to_numpy().astype(float) for t in targets}
    kept_back = np.arange(len(sample)) % 5 == 0
    slots = (len(targets), len(VIEWS), 2, BUCKETS + 1)

    def fit(taught: np.ndarray) -> dict[str, dict[str, Model]]:
        return {t: {v: calibrated(fitted(views[v], np.where(kept_back, np.nan, marks[t]), taught[i, j]), views[v], np.where(kept_back, marks[t], np.nan))
                    for j, v in enumerate(VIEWS)} for i, t in enumerate(targets)}

    def taught_by(models: dict[str, dict[str, Model]]) -> np.ndarray:
        """The lessons from all documents but the labelled ones."""
        shared = docs.sparkSession.sparkContext.broadcast(models)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(slots, np.int64)
            for batch in batches:
                for _, _, found in features(batch):
                    for i, target in enumerate(targets):
                        total[i] += lessons(shared.value[target], found)
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total.ravel()[slot])], names=["slot", "n"])

        # One number for each slot at most, however many documents there are.
        sums = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(slots, np.int64)
        total.ravel()[sums["slot"].to_numpy()] = sums["n"].to_numpy()
        return total - np.array([lessons(models[t], views, ~np.isnan(marks[t])) for t in targets])

    by_target = fit(np.zeros(slots, np.int64))
    for _ in range(ROUNDS - 1):
        by_target = fit(taught_by(by_target))
    learned = {}
    for target in targets:
        tested = kept_back & ~np.isnan(marks[target])
        scores = np.column_stack([margins(by_target[target][v], views[v]) for v in VIEWS])
        learned[target] = by_target[target], combination(scores[tested], marks[target][tested])
    models = docs.sparkSession.sparkContext.broadcast(learned)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, views in features(batch):
                found = []
                for target in targets:
                    by_view, weights = models.value[target]
                    scores = [margins(by_view[v], views[v]) for v in VIEWS]
                    found.append(pa.array(chances(np.column_stack([*scores, np.ones(len(ids))]) @ weights)))
                yield pa.RecordBatch.from_arrays([ids, *found], names=["doc_id", *targets])

    return docs.mapInArrow(score, ", ".join(["doc_id long", *[f"{t} double" for t in targets]]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities that a document is good and that it is toxic, and whether to keep it."""
    scores = classified(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scores.withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))
