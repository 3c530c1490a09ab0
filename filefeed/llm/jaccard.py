"""Near-duplicate groups by the Jaccard similarity of word n-grams.

Two texts link when their sets of distinct n-grams have a similarity of at least the
threshold. Sets are compared inside small blocks of likely partners:

1. Texts with equal sets are one class; copies cost no comparison.
2. Min-hash bands deal the classes to blocks, so the join is by key on any number of
   machines. With 32 bands of 4 values, a pair at similarity 0.85 misses every band once in
   about 1e10 pairs, a closer one more rarely still.
3. In a block, n-grams are hashed into groups, and a set's counts per group are a point. The
   points lie in an R-tree. The summed minima of two points' coordinates, or of a point and
   the upper corner of a node, bound the overlap of the sets, so most of the tree is skipped.
   Surviving pairs are verified on the exact n-gram hashes.
4. A block reports links that connect its classes, not all pairs: nodes of the tree that
   already lie in the searching class's component are skipped. Links of all blocks then
   join up to components.

Blocks of more than ``chunk`` classes are cut, and every pair of pieces is its own task. So
no task holds more than two pieces, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filefeed.llm import words as W
from filefeed.llm.components import components
from filefeed.session import materialize, ship_package

GROUPS = 64
FAN_OUT = 16
BANDS, ROWS = 32, 4


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    found = W.words(texts)
    grams = W.shingles(found.hashes, size)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(grams[a:b - size + 1]))
        else:
            out.append(W.shingles(found.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def _min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` band keys for each non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    random = np.random.default_rng(9)
    out = np.zeros((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        for _ in range(ROWS):
            turn, factor = random.integers(1 << 32, size=2, dtype=np.uint32)
            least = np.minimum.reduceat((flat ^ turn) * (factor | np.uint32(1)), first)
            out[:, band] = W.mix(out[:, band] + least + np.uint64(1))
        out[:, band] += np.uint64(band)
    return out


def _tree(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Points packed into nodes of ``FAN_OUT``, sorted by size and then by their largest spread;
    for each level from the leaves up, the nodes' upper corners and smallest sizes."""
    spread = int(np.argmax(points.std(axis=0)))
    order = np.lexsort((points[:, spread], sizes))
    levels, corners, least = [], points[order], sizes[order]
    while len(corners) > 1:
        cuts = np.arange(0, len(corners), FAN_OUT)
        corners, least = np.maximum.reduceat(corners, cuts, axis=0), np.minimum.reduceat(least, cuts)
        levels.append((corners, least))
    return order, levels


def _block_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a block as its similar pairs do."""
    points = np.stack([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for s in sets])
    sizes = np.array([len(s) for s in sets])
    order, levels = _tree(points, sizes)
    points, sizes = points[order], sizes[order]
    root = np.arange(len(sets))
    links = []

    def enough(overlap: np.ndarray, own: int, other: np.ndarray) -> np.ndarray:
        return (100 + percent) * overlap >= percent * (own + other)

    for i in range(len(sets)):
        nodes = np.arange(len(levels[-1][0])) if levels else np.zeros(0, int)
        for depth in range(len(levels) - 1, -1, -1):
            corners, least = levels[depth]
            nodes = nodes[enough(np.minimum(corners[nodes], points[i]).sum(axis=1), sizes[i], least[nodes])]
            below = len(levels[depth - 1][0]) if depth else len(sets)
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < below]
        near = nodes[(nodes < i) & (root[nodes] != root[i])]
        near = near[enough(np.minimum(points[near], points[i]).sum(axis=1), sizes[i], sizes[near])]
        for j in near.tolist():
            if root[i] == root[j]:
                continue
            both = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if enough(both, sizes[i], sizes[j]):
                root[root == root[i]] = root[j]
                links.append((int(order[i]), int(order[j])))
    return links


def similar_groups(texts: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                   chunk: int = 2000) -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``texts``.

    Texts link when ``100 * overlap >= percent * union`` of their distinct ``size``-word
    n-grams (words are runs without ASCII white space, A-Z folded). ``component_id`` is the
    smallest key reachable by links, its own included. Null, empty and blank texts have no
    n-gram, link with nothing and keep their own key. Repeated keys keep one row each; a
    component without any non-null key has a null id.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    identity = [F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), F.col("text")).alias("t2")]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                sets = _sets(part.column("text"), size)
                full = [i for i, s in enumerate(sets) if len(s)]
                names, bands = [None] * len(sets), [None] * len(sets)
                if full:
                    keys = _min_hashes([sets[i] for i in full]).view(np.int64)
                    for i, own in zip(full, keys, strict=True):
                        s = sets[i]
                        names[i] = np.array([s.sum(), W.mix(s).sum()], np.uint64).tobytes()
                        bands[i] = own
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("key", "t1", "t2")), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["key", "t1", "t2", "n_shingles", "class", "bands"])

    key_type = texts.schema["key"].dataType.simpleString()
    signed = materialize(texts.select("key", "text", *identity).mapInArrow(
        sign, f"key {key_type}, t1 long, t2 long, n_shingles long, class binary, bands array<long>"))
    classes = signed.filter("class is not null").groupBy("class").agg(
        F.min(F.struct("t1", "t2")).alias("t"), F.first("bands").alias("bands"))
    banded = materialize(classes.select("class", "t", F.explode("bands").alias("band")))
    # Of blocks with the same members, one is enough.
    blocks = (banded.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("members"))
              .filter("n > 1").groupBy("n", "members").agg(F.min("band").alias("band")))
    pieces = F.ceil(F.col("n") / chunk).cast("int")
    own = F.pmod(F.xxhash64(F.lit("piece"), F.col("class")), F.col("pieces")).cast("int")
    members = (banded.join(blocks.select("band", pieces.alias("pieces")), "band")
               .withColumn("piece", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
               .select("class", "t", F.xxhash64("band", F.least("piece", "other"), F.greatest("piece", "other")).alias("block")))
    needed = members.groupBy("t", "class").agg(F.collect_set("block").alias("blocks"))
    wanted = texts.select("text", *identity).join(
        needed.select(F.col("t.t1").alias("t1"), F.col("t.t2").alias("t2"), "class", "blocks"), ["t1", "t2"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                sets = pa.array([s.tobytes() for s in _sets(part.column("text"), size)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("class"), part.column("blocks"), sets], ["class", "blocks", "grams"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, {}
        found: list[tuple[bytes, bytes]] = []

        def close() -> None:
            if len(held) > 1:
                names = list(held)
                found.extend((names[i], names[j]) for i, j in _block_links(
                    [np.frombuffer(held[x], np.uint64) for x in names], percent))

        for batch in batches:
            for block, name, grams in zip(*(batch.column(c).to_pylist() for c in ("block", "class", "grams")), strict=True):
                if block != current:
                    close()
                    current, held = block, {}
                held[name] = grams
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found, strict=True)], ["a", "b"])
                found = []
        close()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found, strict=True)], ["a", "b"])

    # One copy of each text is enough: equal texts give equal rows here.
    sets = wanted.dropDuplicates(["t1", "t2"]).mapInArrow(W.tidy(gather), "class binary, blocks array<long>, grams binary")
    links = (sets.select("class", "grams", F.explode("blocks").alias("block"))
             .repartition("block").sortWithinPartitions("block").mapInArrow(W.tidy(link), "a binary, b binary"))
    roots = components(links)
    rows = signed.select("key", "n_shingles", "class").join(
        roots.select(F.col("node").alias("class"), "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = rows.filter("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    return rows.join(least, "root", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("least")).alias("component_id"))
