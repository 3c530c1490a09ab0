"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if any string of ``length`` bytes that covers it also starts somewhere else, in
the same text or another. Sorting every suffix of a large corpus would move hundreds of
bytes per byte of text, so only suffixes that can have a twin are sorted:

1. *Anchors.* Among the k-byte strings inside each window of ``length`` bytes, the one with
   the smallest hash is the window's anchor. Equal windows have equal anchors at equal
   places. A run of neighbouring windows shares an anchor, so a text of n bytes gives about
   ``2 n / length`` ... ``4 n / length`` rows.
2. *Counting.* An anchor seen once in the corpus has no repeated window. A run whose whole
   surroundings occur again has only repeated windows. Both are settled by counting hashes.
3. *Suffix sort.* The other runs lie at the ends of repeated passages. Their bytes are dealt
   by anchor, and the suffixes at their windows are merge-sorted. Prefix sums of polynomial
   hashes give the hash of any range, so a binary search over lengths finds where two
   suffixes part and one more byte orders them. Neighbours in this order that agree over
   ``length`` bytes are repeats, which a comparison of the bytes confirms.
4. *Removal.* The windows found go back to their texts, where they are joined and cut out.

Anchors with many different surroundings are dealt in short runs, by a hash of the bytes
common to all windows of the run.

Repeated strings of whole words have anchors of whole words. As these are fewer, all windows around an
anchor seen twice are counted, and nothing is sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filefeed.llm import words as W
from filefeed.session import materialize, ship_package

#: The first two bytes of characters that count as a word each, as their scripts have no spaces:
#: Thai and Lao, Burmese, Khmer, kana and ideographs.
UNSPACED = ((0xE0B8, 0xE0BB), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xF0A0, 0xF0B3))
POSITION_BITS = 22
PIECE = 1 << 20


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of several texts, with the row, first byte and place in its text of each piece.
    Very long texts are cut into pieces that overlap by one window less a byte."""
    data, offsets = W.text_bytes(texts)
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if b - a > 2 * PIECE:
            for first in range(a, b - length + 1, PIECE):
                last = min(b, first + PIECE + length - 1)
                yield data[first:last], np.array([row]), np.array([0, last - first]), np.array([first - a])
    small = np.flatnonzero(np.diff(offsets) <= 2 * PIECE)
    if len(small) == len(offsets) - 1:
        yield data, small, offsets, np.zeros(len(small), np.int64)
    else:
        for row in small.tolist():
            a, b = offsets[row], offsets[row + 1]
            yield data[a:b], np.array([row]), np.array([0, b - a]), np.zeros(1, np.int64)


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, from minima to both sides of block borders."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: the piece, first and last window, anchor and surroundings."""
    k = length // 2
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    sums = W.prefix_sums(data)
    grams = W.mix((sums[k:] - sums[:-k]) * W.powers(W.BASE_INVERSE, len(sums) - k))
    places = np.uint64((1 << POSITION_BITS) - 1)
    least = _least_in_window((grams & ~places) | np.arange(len(grams), dtype=np.uint64), length - k + 1)
    anchor = (least & places).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    valid = np.arange(len(anchor)) + length <= offsets[1:][owner]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new & valid)
    last = np.flatnonzero(valid & np.append(new[1:] | ~valid[1:], True))
    at = anchor[first]
    around = W.mix(W.range_hashes(sums, first, last + length) + (at - first).astype(np.uint64) * np.uint64(1 << 32)
                   + (last - first).astype(np.uint64))
    return owner[first], first, last, grams[at].view(np.int64), around.view(np.int64)


def sorted_repeats(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` agree with another of their group over ``length`` bytes."""
    lead = length // 4
    sums, scale = W.prefix_sums(data), W.powers(W.BASE_INVERSE, len(data) + 1)

    def part(x: np.ndarray, skip: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
        return (sums[x + skip + size] - sums[x + skip]) * scale[x]

    # Only suffixes with equal first bytes can be neighbours that agree; the rest need no order.
    bucket = W.mix(part(starts, 0, lead) + W.mix(groups.astype(np.uint64)))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    sizes = np.diff(np.append(first, len(bucket)))
    shared = np.repeat(sizes > 1, sizes)
    order = order[shared]
    if not len(order):
        return np.zeros(len(starts), bool)
    sizes = sizes[sizes > 1]
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)

    def common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the common start of suffixes, ``length`` at most, by binary search."""
        low = np.where(part(x, 0, length) == part(y, 0, length), length, lead)
        high = np.full(len(x), length)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_] + 1) // 2
            same = part(x[open_], 0, middle) == part(y[open_], 0, middle)
            low[open_[same]] = middle[same]
            high[open_[~same]] = middle[~same] - 1
            open_ = open_[low[open_] < high[open_]]
        return low

    def before(x: np.ndarray, y: np.ndarray, ties: np.ndarray) -> np.ndarray:
        same = common(x, y)
        end = np.minimum(same, length - 1)
        return np.where(same == length, ties, data[x + end] < data[y + end])

    suffixes = starts[order]
    width = 1
    while width < sizes.max():
        open_ = np.flatnonzero(size > width)
        at = open_ - begin[open_]
        run = at // width
        low = begin[open_] + (run ^ 1) * width
        high = np.minimum(low + width, begin[open_] + size[open_])
        first, last = low.copy(), np.maximum(low, high)
        active = np.flatnonzero(first < last)
        later = run & 1 == 1
        while len(active):
            middle = (first[active] + last[active]) // 2
            # An equal suffix of the earlier run goes first, so the order is stable.
            ahead = before(suffixes[middle], suffixes[open_[active]], later[active])
            first[active[ahead]] = middle[ahead] + 1
            last[active[~ahead]] = middle[~ahead]
            active = active[first[active] < last[active]]
        rank = np.where(low < high, first - low, 0)
        to = begin[open_] + (run & ~1) * width + at - run * width + rank
        suffixes[to], order[to] = suffixes[open_], order[open_]
        width *= 2

    x, y = suffixes[:-1], suffixes[1:]
    same = (begin[1:] == begin[:-1]) & (part(x, 0, length) == part(y, 0, length))
    pair = np.flatnonzero(same)
    if not _confirmed(data, x[pair], y[pair], length):
        return _exact_repeats(data, starts, groups, length)
    out = np.zeros(len(starts), bool)
    out[order[pair]] = True
    out[order[pair + 1]] = True
    return out


def _confirmed(data: np.ndarray, x: np.ndarray, y: np.ndarray, length: int) -> bool:
    """Whether the bytes of all pairs really agree. Where a pair is the previous one moved by
    a byte, only its last byte is new."""
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    head = np.append(True, (x[1:] != x[:-1] + 1) | (y[1:] != y[:-1] + 1))[:len(x)]
    if not np.array_equal(data[x + length - 1], data[y + length - 1]):
        return False
    heads = np.flatnonzero(head)
    reach = np.arange(length)
    return all(np.array_equal(data[x[some][:, None] + reach], data[y[some][:, None] + reach])
               for some in np.array_split(heads, len(heads) // 2000 + 1))


def _exact_repeats(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """The same answer from the strings themselves, for a batch in which two hashes collided."""
    keys = [(g, data[s:s + length].tobytes()) for s, g in zip(starts.tolist(), groups.tolist(), strict=True)]
    seen: dict[tuple[int, bytes], int] = {}
    for k in keys:
        seen[k] = seen.get(k, 0) + 1
    return np.array([seen[k] > 1 for k in keys], bool)


def _joined(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Maximal runs of overlapping or touching spans, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def word_edges(body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of one text begin and end: runs without ASCII white space, and single
    characters of ``UNSPACED`` scripts."""
    inside = ~np.isin(body, np.frombuffer(W.WHITE_SPACE, np.uint8))
    pairs = body.astype(np.int32) << 8
    pairs[:-1] |= body[1:]
    alone = np.zeros(len(body), bool)
    for first, last in UNSPACED:
        alone |= (pairs >= first) & (pairs <= last)
    leads = (body & 0xC0) != 0x80
    alone = alone[np.maximum.accumulate(np.where(leads, np.arange(len(body)), 0))]
    begins = inside & leads
    begins[1:] &= ~inside[:-1] | alone[1:] | alone[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _word_runs(body: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``words`` words with one anchor, a string of half as many words: the
    first byte, the end and the anchor."""
    start, end = word_edges(body)
    k, windows = words // 2, len(start) - words + 1
    none = np.zeros(0, np.int64)
    found = [(none, none, none)]
    if windows > 0:
        grams = W.mix(W.range_hashes(W.prefix_sums(body), start[:len(start) - k + 1], end[k - 1:]))
    for lead in range(0, windows, PIECE):
        part = grams[lead:lead + PIECE + words - k]
        places = np.uint64((1 << POSITION_BITS) - 1)
        at = (_least_in_window((part & ~places) | np.arange(len(part), dtype=np.uint64), words - k + 1) & places).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], len(at)) - 1
        found.append((start[lead + first], end[lead + last + words - 1], part[at[first]].view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _word_spans(texts: DataFrame, words: int) -> DataFrame:
    """``spans`` of the texts that hold all their strings of ``words`` words found more than once, and some others."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", PIECE):
                runs = [_word_runs(np.frombuffer(text.as_buffer(), np.uint8), words) for text in part.column("text")]
                owner = np.repeat(np.arange(len(runs)), [len(r[0]) for r in runs])
                ids = [part.column(c).to_numpy()[owner] for c in ("_t1", "_t2")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*ids, *map(np.concatenate, zip(*runs, strict=True)))],
                                                 ["_t1", "_t2", "first", "end", "anchor"])

    # No string of so many words is shorter: one byte each, and what parts them.
    long = texts.filter(F.octet_length("text") >= 2 * words - 1)
    rows = materialize(long.mapInArrow(W.tidy(anchors), "_t1 long, _t2 long, first long, end long, anchor long"))
    repeated = rows.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    return rows.join(repeated, "anchor").groupBy("_t1", "_t2").agg(F.collect_set(F.struct("first", "end")).alias("_spans"))


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``texts`` filtered by a short form of the keys of ``spans``, at most 4 million numbers: those that can
    (``left_semi``) or cannot (``left_anti``) have spans. So the other texts need not be shuffled."""
    short = F.pmod("_t1", F.lit(1 << 22))
    return texts.withColumn("_short", short).join(F.broadcast(spans.select(short.alias("_short")).distinct()), "_short", how).drop("_short")


def _repeated_words(named: DataFrame, spans: DataFrame, words: int) -> DataFrame:
    """Strings of ``words`` whole words that occur more than once, as ``spans`` of their texts.

    ``spans`` hold every repeated string of that many words. But neighbouring parts of a span can
    repeat different texts, so the strings inside are counted on their own, by two hashes.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                body = np.frombuffer(batch.column("text")[row].as_buffer(), np.uint8)
                start, end = word_edges(body)
                inner = [np.arange(np.searchsorted(start, a), np.searchsorted(end, b, "right") - words + 1)
                         for a, b in _joined(batch.column("_spans")[row].as_py())]
                at = np.concatenate(inner)
                if not len(at):
                    continue
                sums = W.prefix_sums(body)
                first, last = start[at], end[at + words - 1]
                hashes = [W.mix(W.range_hashes(sums, first, e)).view(np.int64) for e in (last, end[at + words // 2])]
                same = [pa.array(np.full(len(at), batch.column(c)[row].as_py(), np.int64)) for c in ("_t1", "_t2", "copies")]
                yield pa.RecordBatch.from_arrays([*same, *map(pa.array, (*hashes, first, last))], ["_t1", "_t2", "copies", "whole", "head", "first", "end"])

    held = _with_spans(named, spans, "left_semi").join(spans, ["_t1", "_t2"]).groupBy("_t1", "_t2").agg(
        F.first("text").alias("text"), F.first("_spans").alias("_spans"), F.count("*").alias("copies"))
    seen = materialize(held.mapInArrow(W.tidy(windows), "_t1 long, _t2 long, copies long, whole long, head long, first long, end long"))
    repeated = seen.groupBy("whole", "head").agg(F.sum("copies").alias("n")).filter("n > 1").select("whole", "head")
    return seen.join(repeated, ["whole", "head"]).groupBy("_t1", "_t2").agg(F.collect_list(F.struct("first", "end")).alias("_spans"))


def _byte_spans(named: DataFrame, length: int, crowded: int) -> DataFrame:
    """The repeated strings of ``length`` bytes, joined where runs of windows share an anchor, as ``spans`` of their texts."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", PIECE):
                ids = [part.column(c).to_numpy() for c in ("_t1", "_t2")]
                for data, rows, offsets, place in _pieces(part.column("text"), length):
                    owner, first, last, anchor, around = _runs(data, offsets, length)
                    base = (place - offsets[:-1])[owner]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (*(i[rows[owner]] for i in ids), anchor, around,
                                               (first + base).astype(np.int64), (last - first).astype(np.int32))],
                        ["_t1", "_t2", "anchor", "around", "first", "more"])

    rows = (named.filter(F.octet_length("text") >= length)
            .mapInArrow(W.tidy(anchors), "_t1 long, _t2 long, anchor long, around long, first long, more int"))
    rows = materialize(rows)
    kinds = rows.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("_t1", "_t2", "first", "more")).alias("one"))
    repeated = rows.groupBy("anchor").agg(F.count("*").alias("total")).filter("total > 1").select("anchor")
    kinds = materialize(kinds.join(repeated, "anchor"))
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    settled = kinds.filter("n > 1").select("anchor", "around")
    whole = rows.join(settled, ["anchor", "around"]).select(
        "_t1", "_t2", "first", (F.col("first") + F.col("more") + length).alias("end")).distinct()
    open_ = (kinds.join(crowds.filter("kinds > 1"), "anchor")
             .select("one.*", "anchor", F.col("n").alias("copies"), (F.col("kinds") > crowded).alias("crowded"))
             .groupBy("_t1", "_t2").agg(F.collect_list(F.struct("first", "more", "anchor", "copies", "crowded")).alias("runs")))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = 16
        for batch in batches:
            for row in range(batch.num_rows):
                body = np.frombuffer(batch.column("text")[row].as_buffer(), np.uint8)
                out = []
                for run in batch.column("runs")[row].as_py():
                    first, last = run["first"], run["first"] + run["more"]
                    if not run["crowded"]:
                        out.append((run["anchor"], first, body[first:last + length].tobytes(), run["copies"]))
                        continue
                    # Cuts lie at fixed distances from the anchor's place, which equal windows share.
                    k = length // 2
                    sums = W.prefix_sums(body[first:last + length])
                    inside = W.mix((sums[k:] - sums[:-k]) * W.powers(W.BASE_INVERSE, len(sums) - k)).view(np.int64)
                    at = first + int(np.flatnonzero(inside == run["anchor"])[0])
                    for cut in range(first - (first - at) % short, last + 1, short):
                        a, b = max(first, cut), min(last, cut + short - 1)
                        core = hashlib.blake2b(body[cut + short - 1:cut + length].tobytes() + (at - cut).to_bytes(4, "little"), digest_size=8)
                        out.append((int.from_bytes(core.digest(), "little", signed=True), a, body[a:b + length].tobytes(), run["copies"]))
                ids = [[batch.column(c)[row].as_py()] * len(out) for c in ("_t1", "_t2")]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(i, pa.int64()) for i in ids),
                     *(pa.array([o[j] for o in out], t) for j, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.int64())))],
                    ["_t1", "_t2", "bucket", "first", "bytes", "copies"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < 4 * PIECE:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            buckets = table.column("bucket").to_numpy()
            cut = int(np.searchsorted(buckets, buckets[-1]))
            if cut:
                yield from settle(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield from settle(pa.Table.from_batches(held).combine_chunks())

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        data, offsets = W.text_bytes(table.column("bytes").combine_chunks() if table.num_rows else pa.array([], pa.binary()))
        windows = np.diff(offsets) - length + 1
        buckets = table.column("bucket").to_numpy()
        owner = np.repeat(np.arange(len(windows)), windows)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        hit = sorted_repeats(data, offsets[:-1][owner] + inner, buckets[owner], length)
        hit &= (table.column("copies").to_numpy() == 1)[owner]
        edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
        border = np.append(True, owner[1:] != owner[:-1])
        begin = np.flatnonzero(hit & (np.append(edge[:-1] == 1, [])[:len(hit)].astype(bool) | border))
        stop = np.flatnonzero(hit & ((edge[1:] == -1) | np.append(border[1:], True)))
        own = owner[begin]
        first = table.column("first").to_numpy()[own]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(table.column(c).to_numpy()[own]) for c in ("_t1", "_t2")),
             pa.array(first + inner[begin]), pa.array(first + inner[stop] + length)], ["_t1", "_t2", "first", "end"])

    ends = (named.join(open_, ["_t1", "_t2"]).dropDuplicates(["_t1", "_t2"])
            .mapInArrow(W.tidy(segments), "_t1 long, _t2 long, bucket long, first long, bytes binary, copies long")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(W.tidy(compare), "_t1 long, _t2 long, first long, end long"))
    return whole.union(ends).groupBy("_t1", "_t2").agg(F.collect_set(F.struct("first", "end")).alias("_spans"))


def remove_repeats(texts: DataFrame, text: str = "text", length: int = 400, crowded: int = 2000,
                   whole_characters: bool = False, words: int | None = None) -> DataFrame:
    """Every row of ``texts`` with ``kept_text`` (binary), ``n_bytes``, ``n_removed``, ``n_spans``.

    Texts are UTF-8 bytes and a null is empty. Removed are bytes that a repeated string of
    ``length`` bytes covers, judged on the input; ``n_spans`` counts the maximal runs removed.
    ``whole_characters`` keeps every character that a removed run would split, so that what
    is left is valid UTF-8. With ``words``, repeated strings of that many whole words are removed
    instead, however short (see ``word_edges``). Matches end at a text's borders. Texts under ``length`` bytes, and texts of an empty
    table, stay as they are. Other columns pass through, but for earlier ones of these names.
    """
    spark = texts.sparkSession
    ship_package(spark)
    texts = texts.drop("kept_text", "n_bytes", "n_removed", "n_spans")
    identity = {"_t1": F.xxhash64(text), "_t2": F.xxhash64(F.lit(1), F.col(text))}

    named = texts.select(F.col(text).alias("text"), *(c.alias(n) for n, c in identity.items()))
    keyed = texts.withColumns(identity)
    if words:
        spans = materialize(_repeated_words(named, materialize(_word_spans(named, words)), words))
        rest = _with_spans(keyed, spans, "left_anti").withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType))
        joined = _with_spans(keyed, spans, "left_semi").join(spans, ["_t1", "_t2"], "left").unionByName(rest)
    else:
        joined = keyed.join(_byte_spans(named, length, crowded), ["_t1", "_t2"], "left")
    schema = T.StructType([*texts.schema.fields, T.StructField("kept_text", T.BinaryType()), *(
        T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text, 8 * PIECE):
                kept, counts = [], []
                for body, spans_ in zip(part.column(text), part.column("_spans").to_pylist(), strict=True):
                    body = body.as_buffer().to_pybytes() if body.is_valid else b""
                    parts, at, removed, n = [], 0, 0, 0
                    for first, end in _joined(spans_ or []):
                        if whole_characters:
                            while first < end and body[first] & 0xC0 == 0x80:
                                first += 1
                            while end > first and end < len(body) and body[end] & 0xC0 == 0x80:
                                end -= 1
                        n += end > first
                        parts.append(body[at:first])
                        removed += end - first
                        at = end
                    kept.append(b"".join([*parts, body[at:]]))
                    counts.append((len(body), removed, n))
                numbers = [pa.array([c[j] for c in counts], pa.int64()) for j in range(3)]
                names = [n for n in part.schema.names if n not in ("_t1", "_t2", "_spans")]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(kept, pa.binary()), *numbers],
                                                 [*names, "kept_text", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(W.tidy(cut), schema)
