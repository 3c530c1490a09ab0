"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and the words' first letters, hashed into one table.
Each term has a weight and a small vector; a pair of terms adds the product of their
vectors. So an insult next to the mention of a group can count for more than both alone,
which additive weights cannot express.

Terms whose presence says nothing about the label in the fitted sample keep zero weight,
so the many neutral words of a long text do not drown the few that matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from filefeed.llm import words as W
from filefeed.llm.samples import labelled_rows
from filefeed.session import ship_package

BITS = 18
PREFIXES = (4, 5)
#: ASCII bytes that are no letters; every other byte belongs to a word.
BREAKS = bytes(b for b in range(128) if not chr(b).isalpha())


class ToxicityModel(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text as table rows, text after text, and where each text's begin."""
    found = W.words(texts, BREAKS)
    data, _ = W.text_bytes(texts)
    sums = W.prefix_sums(data, fold=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
    keys = [found.hashes]
    owners = [owner]
    for n in PREFIXES:
        longer = found.end - found.start > n
        start = found.start[longer]
        keys.append(W.mix(W.range_hashes(sums, start, start + n) + np.uint64(n)))
        owners.append(owner[longer])
    rows = np.concatenate(keys) >> np.uint64(64 - BITS)
    both = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(BITS)) | rows)
    owner = (both >> np.uint64(BITS)).astype(np.int64)
    return (both & np.uint64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(owner, np.arange(len(texts) + 1))


def fit(texts: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", per_label: int = 4000,
        width: int = 4, epochs: int = 8, rate: float = 0.1, evidence: float = 12.0) -> ToxicityModel:
    """Fit on ``texts`` with a label in the table ``labels``: about ``per_label`` labelled 1 and as many 0.

    A term is used if its chi-square statistic against the label reaches ``evidence``. The
    bias is moved afterwards to the labels' real shares. If a label is missing altogether,
    the model gives every text the score 0.
    """
    ship_package(texts.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                rows, first = terms(part.column(text))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(rows, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(label).cast(pa.int32()), lists], ["label", "rows"])

    labelled = labels.filter(labels[label].isin(0, 1) & labels[key].isNotNull())
    real = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    nothing = ToxicityModel(-50.0, np.zeros(1 << BITS, np.float32), np.zeros((1 << BITS, width), np.float32))
    if len(real) < 2:
        return nothing
    sample = labelled_rows(texts.select(key, text), labelled, label, key, per_label).select(label, text).mapInArrow(
        features, "label int, rows array<int>").toArrow()
    target = sample.column("label").to_numpy()
    rows = [np.asarray(x.values) for x in sample.column("rows")]
    n, positive = len(target), int(target.sum())
    if not 0 < positive < n:
        return nothing
    seen = np.bincount(np.concatenate(rows), minlength=1 << BITS).astype(float)
    seen_in_positive = np.bincount(np.concatenate([r for r, y in zip(rows, target, strict=True) if y]), minlength=1 << BITS)
    expected = seen * positive / n
    spread = expected * (1 - positive / n) * (1 - seen / n)
    useful = ((seen_in_positive - expected) ** 2 / np.maximum(spread, 1e-9) >= evidence) & (seen >= 3)
    rows = [r[useful[r]] for r in rows]

    random = np.random.default_rng(8)
    weights = np.zeros(1 << BITS, np.float32)
    vectors = np.where(useful[:, None], random.normal(0, 0.05, (1 << BITS, width)), 0).astype(np.float32)
    weight_steps, vector_steps = np.full(1 << BITS, 1e-2), np.full((1 << BITS, width), 1e-2)
    bias = 0.0
    for _ in range(epochs):
        for i in random.permutation(n):
            own = rows[i]
            v = vectors[own]
            total = v.sum(axis=0)
            value = bias + weights[own].sum() + 0.5 * float((total ** 2 - (v ** 2).sum(axis=0)).sum())
            gap = 1 / (1 + np.exp(-np.clip(value, -30, 30))) - target[i]
            bias -= rate * 0.1 * gap
            if len(own):
                down = gap + 1e-4 * weights[own]
                weight_steps[own] += down ** 2
                weights[own] -= rate * down / np.sqrt(weight_steps[own])
                down = gap * (total - v) + 1e-3 * v
                vector_steps[own] += down ** 2
                vectors[own] -= 0.5 * rate * down / np.sqrt(vector_steps[own])
    bias += np.log(real[1] / real[0]) - np.log(positive / (n - positive))
    return ToxicityModel(float(bias), weights, vectors)


def score(texts: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``toxicity`` (0 to 1) to every row; whole texts count.

    A null or empty text has no terms and gets the score of the bias alone. Other columns
    pass through, but for an earlier ``toxicity``, which is replaced.
    """
    ship_package(texts.sparkSession)
    texts = texts.drop("toxicity")
    schema = T.StructType([*texts.schema.fields, T.StructField("toxicity", T.DoubleType())])
    table = np.hstack([model.weights[:, None], model.vectors]).astype(np.float32)
    used = np.abs(table).sum(axis=1) > 0

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                rows, first = terms(part.column(text))
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                kept = used[rows]
                owner, values = owner[kept], table[rows[kept]].astype(np.float64)
                total = np.stack([np.bincount(owner, values[:, j], part.num_rows) for j in range(values.shape[1])], axis=1)
                squares = np.bincount(owner, (values[:, 1:] ** 2).sum(axis=1), part.num_rows)
                value = model.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(axis=1) - squares)
                chance = 1 / (1 + np.exp(-np.clip(value, -50, 50)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance)], [*part.schema.names, "toxicity"])

    return texts.mapInArrow(rate, schema)
