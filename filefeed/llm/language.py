"""Language identification by averaged subword embeddings and a linear softmax.

Every 2-, 3- and 4-byte piece of a text picks one row of a hashed embedding table; the
average of these rows goes through a linear softmax. Both tables are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled texts. A temperature
and a rejection threshold are then set on texts held back from training.

Since everything before the softmax is linear, the two tables are multiplied once after
training: scoring adds one small vector per piece, whatever the embedding's width.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filefeed.llm import words as W
from filefeed.llm.samples import labelled_sample
from filefeed.session import ship_package

UNDETERMINED = "und"
BITS = 16
SIZES = (2, 3, 4)

_FOLD = np.full(256, 32, np.uint8)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_BLANK = {n: (int.from_bytes(b" " * n, "little") * (2654435761 + 2 * n) % (1 << 32)) >> (32 - BITS) for n in SIZES}


class LanguageModel(NamedTuple):
    """``logits``: a row per hashed piece, a column per label and a last one that counts pieces."""

    labels: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each piece size, the table row at every byte, and each text's first and last + 1 byte.
    Letters are folded to lower case; digits, marks and white space all count as a blank."""
    data, offsets = W.text_bytes(texts)
    data = _FOLD.take(data).astype(np.uint32)
    data = np.concatenate([data, np.full(4, 32, np.uint32)])
    value = data[:-4].copy()
    for n in range(2, max(SIZES) + 1):
        value |= data[n - 1:len(data) - 5 + n] << np.uint32(8 * (n - 1))
        if n in SIZES:
            rows = (value * np.uint32((2654435761 + 2 * n) & 0xFFFFFFFF)) >> np.uint32(32 - BITS)
            yield rows.astype(np.int64), np.stack([offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - n + 1)])


def _counts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct table rows of each text with their shares."""
    found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for n, (rows, bounds) in zip(SIZES, pieces(texts), strict=True):
        for i, (a, b) in enumerate(bounds.T.tolist()):
            own = rows[a:b]
            found[i].append(own[own != _BLANK[n]])
    out = []
    for own in found:
        rows, counts = np.unique(np.concatenate(own), return_counts=True)
        out.append((rows, counts / max(1, counts.sum())))
    return out


def fit(texts: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text", per_label: int = 800,
        width: int = 16, epochs: int = 6, rate: float = 0.5, lost: float = 0.001) -> LanguageModel:
    """Train on about ``per_label`` texts of each label; a fifth of them only calibrates.

    ``lost`` is the share of rightly labelled texts that the rejection threshold may cost.
    Without any labelled text, the model has no labels and rejects everything.
    """
    ship_package(texts.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                own = _counts(part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [part.column(label).cast(pa.string()), pa.array([r.astype(np.int32) for r, _ in own], pa.list_(pa.int32())),
                     pa.array([s.astype(np.float32) for _, s in own], pa.list_(pa.float32()))], ["label", "rows", "shares"])

    chosen = labelled_sample(texts.filter(F.col(text).isNotNull()), label, key, per_label)
    sample = (chosen.select(F.col(label).cast("string").alias(label), text)
              .mapInArrow(W.tidy(features), "label string, rows array<int>, shares array<float>").toArrow())
    labels = sorted(set(sample.column("label").to_pylist()))
    if not labels:
        return LanguageModel([], np.zeros((1 << BITS, 1), np.float32), np.zeros(0), 1.0, 1.0)
    target = np.array([labels.index(x) for x in sample.column("label").to_pylist()])
    rows = [np.asarray(x.values) for x in sample.column("rows")]
    shares = [np.asarray(x.values) for x in sample.column("shares")]
    random = np.random.default_rng(7)
    order = random.permutation(len(target))
    kept, trained = order[:len(order) // 5], order[len(order) // 5:]
    table = random.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    linear, bias = np.zeros((width, len(labels)), np.float32), np.zeros(len(labels), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(trained):
            if not len(rows[i]):
                continue
            mean = shares[i] @ table[rows[i]]
            gap = _softmax(mean @ linear + bias)
            gap[target[i]] -= 1
            back = linear @ gap
            linear -= step * np.outer(mean, gap)
            bias -= 0.1 * step * gap
            # The step over all pieces is scaled up: each holds a small share of the average.
            table[rows[i]] -= (20 * step) * shares[i][:, None] * back
    logits = table @ linear
    held = np.array([shares[i] @ logits[rows[i]] + bias if len(rows[i]) else bias for i in kept]).reshape(-1, len(labels))
    temperature, threshold = _calibrate(held, target[kept], lost)
    logits = np.hstack([logits, np.ones((1 << BITS, 1), np.float32)]).astype(np.float32)
    logits[list(_BLANK.values())] = 0
    return LanguageModel(labels, logits, bias, temperature, threshold)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _calibrate(logits: np.ndarray, target: np.ndarray, lost: float) -> tuple[float, float]:
    """The temperature with the smallest log loss, and the score under which texts are rejected."""
    if not len(target):
        return 1.0, 0.0
    options = np.geomspace(0.25, 8, 41)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(target)), target] + 1e-12).mean() for t in options]
    best = float(options[int(np.argmin(losses))])
    chances = _softmax(logits / best)
    right = chances.max(axis=1)[chances.argmax(axis=1) == target]
    return best, float(min(0.5, np.quantile(right, lost) * 0.9)) if len(right) else 0.0


def identify(texts: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` to every row.

    The whole text counts. A null text, or one without a letter, is ``und`` with score 0 and
    rejected; so is every text where the model has no labels. Other columns pass through,
    but for earlier ones of these three names, which are replaced.
    """
    ship_package(texts.sparkSession)
    own = ["lang_pred", "lang_score", "lang_rejected"]
    texts = texts.drop(*own)
    schema = T.StructType([*texts.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType()), T.StructField("lang_rejected", T.BooleanType())])
    labels = np.array([*model.labels, UNDETERMINED], dtype=object)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                column = part.column(text)
                sums = np.zeros((len(column), model.logits.shape[1]))
                for rows, (first, last) in pieces(column):
                    full = np.flatnonzero(last > first)
                    if len(full):
                        # Every second sum is of the bytes between two texts' pieces.
                        cuts = np.stack([first[full], last[full]], axis=1).ravel()
                        values = np.concatenate([model.logits[rows], np.zeros((1, sums.shape[1]), np.float32)])
                        sums[full] += np.add.reduceat(values, cuts, axis=0, dtype=np.float64)[::2]
                chances = _softmax((sums[:, :-1] / np.maximum(1, sums[:, -1:]) + model.bias) / model.temperature) \
                    if model.labels else np.zeros((len(column), 1))
                known = _has_letter(column) & bool(model.labels)
                best = np.where(known, chances.argmax(axis=1), len(model.labels))
                top = np.where(known, chances.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(labels[best], pa.string()), pa.array(top), pa.array(top < max(model.threshold, 1e-9))],
                    [*part.schema.names, *own])

    return texts.mapInArrow(W.tidy(score), schema)


def _has_letter(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
