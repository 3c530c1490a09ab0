"""Text quality from compressed sizes, with one zstandard dictionary per label.

A compressor that knows good texts packs a good text tighter than one that knows bad texts, and
the other way round. The difference of the two sizes, as a share of their sum, says which kind a
text resembles. What a difference is worth depends on how far the text compresses at all
(endless repetition is small under any dictionary) and on its length, so a logistic curve
over the three turns them into a probability.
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
from filefeed.llm.samples import labelled_rows
from filefeed.session import ship_package

LEVEL = 3
PIECE_BYTES = 4000


class QualityModel(NamedTuple):
    """Dictionaries of texts labelled 0 and 1, and the curve over ``measures``; without
    dictionaries, every text has the score ``share``."""

    dictionaries: tuple[bytes, bytes] | None
    curve: np.ndarray
    share: float


def compressors(dictionaries: tuple[bytes, bytes]) -> list:
    import zstandard

    out = []
    for body in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(body)
        dictionary.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))
    return out


def sizes(texts: pa.Array, packers: list) -> np.ndarray:
    """Bytes of each whole text, plain and under both dictionaries; a null is empty."""
    bodies = [b"" if not t.is_valid else t.as_buffer() for t in texts]
    return np.array([[len(b), *(len(p.compress(b)) for p in packers)] for b in bodies], float).reshape(-1, 3)


def measures(size: np.ndarray) -> np.ndarray:
    """The terms of the curve: size difference, compressibility, length and their products."""
    plain, bad, good = size.T
    x = np.stack([np.ones(len(size)), 10 * (bad - good) / (bad + good), np.log((bad + good) / (2 * plain + 2)), np.log(plain + 1) / 8], 1)
    return np.stack([x[:, i] * x[:, j] for i in range(4) for j in range(i, 4)], 1)


def build_dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:size] or b"\n"


def fit(texts: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
        per_label: int = 4000, pieces: int = 8, size: int = 250_000) -> QualityModel:
    """Fit on ``texts`` with a label in the table ``labels``: about ``per_label`` labelled 1 and as many 0.

    Half of them give the dictionaries, of ``size`` bytes each: up to ``pieces`` pieces of 4000
    bytes, spread over the text. The other half, compressed whole, gives the curve; it is
    moved afterwards to the labels' real shares. So what reaches the driver is bounded. Labels
    other than 0 and 1 are ignored. If one of them is missing, every text gets the other as
    its score, and 0.5 if both are.
    """
    ship_package(texts.sparkSession)
    labelled = labels.filter(labels[label].isin(0, 1) & labels[key].isNotNull())
    real = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    nothing = QualityModel(None, np.zeros(10), float(next(iter(real))) if len(real) == 1 else 0.5)
    if len(real) < 2:
        return nothing
    sample = labelled_rows(texts.select(key, text), labelled, label, key, per_label).select(
        F.xxhash64(key).alias("place"), F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    half = F.pmod(F.xxhash64(F.lit("half"), "place"), F.lit(2))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, body in enumerate(batch.column("text")):
                whole = body.as_buffer().to_pybytes() if body.is_valid else b""
                starts = range(0, len(whole), PIECE_BYTES)
                chosen = [starts[j * len(starts) // pieces] for j in range(pieces)] if len(starts) > pieces else starts
                found = [whole[s:s + PIECE_BYTES] for s in chosen]
                yield pa.RecordBatch.from_arrays([pa.array([batch.column(c)[i].as_py()] * len(found), t) for c, t in (
                    ("place", pa.int64()), ("label", pa.int32()))] + [pa.array(found, pa.binary())], ["place", "label", "piece"])

    rows = sample.filter(half == 0).mapInArrow(cut, "place long, label int, piece binary").toArrow().sort_by([("place", "ascending"), ("piece", "ascending")])
    kinds = rows.column("label").to_numpy()
    bodies = rows.column("piece").to_pylist()
    groups = [[b for b, k in zip(bodies, kinds, strict=True) if k == kind] for kind in (0, 1)]
    dictionaries = (build_dictionary(groups[0], size), build_dictionary(groups[1], size))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = compressors(dictionaries)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, sizes(batch.column("text"), packers).T)], ["label", "plain", "bad", "good"])

    rest = sample.filter(half == 1).mapInArrow(measure, "label int, plain double, bad double, good double").toArrow()
    target = rest.column("label").to_numpy()
    positive = int(target.sum())
    if not 0 < positive < len(target):
        return nothing._replace(share=real[1] / (real[0] + real[1]))
    x = measures(np.stack([rest.column(c).to_numpy() for c in ("plain", "bad", "good")], 1))
    curve = logistic(x, target)
    curve[0] += np.log(real[1] / real[0]) - np.log(positive / (len(target) - positive))
    return QualityModel(dictionaries, curve, 0.5)


def logistic(x: np.ndarray, target: np.ndarray, ridge: float = 0.01, steps: int = 40) -> np.ndarray:
    """Weights of a logistic regression by damped Newton steps."""
    def loss(w: np.ndarray) -> float:
        value = x @ w
        return float((np.logaddexp(0, value) - target * value).sum() + ridge / 2 * w @ w)

    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, x.T @ (target - chance) - ridge * weights)
        now = loss(weights)
        while loss(weights + step) > now and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return weights


def score(texts: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Adds ``quality_score`` (0 to 1, higher: label 1 likelier) to every row; whole texts count.

    A null text scores as an empty one. Other columns pass through, but for an earlier
    ``quality_score``, which is replaced.
    """
    ship_package(texts.sparkSession)
    texts = texts.drop("quality_score")
    schema = T.StructType([*texts.schema.fields, T.StructField("quality_score", T.DoubleType())])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = compressors(model.dictionaries) if model.dictionaries else []
        for batch in batches:
            if packers:
                value = measures(sizes(batch.column(text), packers)) @ model.curve
                chance = 1 / (1 + np.exp(-np.clip(value, -50, 50)))
            else:
                chance = np.full(batch.num_rows, model.share)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "quality_score"])

    return texts.mapInArrow(rate, schema)
