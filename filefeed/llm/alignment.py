"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the same bytes, so tokens correspond where their byte ranges overlap. The
places where tokens of both end split a text into groups, the smallest parts that either
tokenizer encodes on its own. They are found by divide and conquer: a common end near the
middle of an interval, looked up by bisection, splits it in two; an interval without one is a
group. All intervals of a batch take each step together.

Neither tokenizer has tokens across a space that follows a word. So texts are cut there, each distinct word of
a batch is encoded and aligned once, and texts are put together from their words.

How often two ids are linked in the whole corpus tells which id of one vocabulary stands for
which of the other, for example to carry embeddings over.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filefeed.llm import words as W
from filefeed.session import materialize, ship_package

SLICE_BYTES = 1 << 21
#: How byte-level vocabularies of this kind split texts before they join bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COMMON_PAIRS = 500_000
#: Texts where splitting at every space would leave an empty part or cut a run of white space.
SPACES = r"^ | $|[\s\x0b\x{85}\p{Z}] "
WORD_END = re.compile(r"(?<=\S) (?!\Z)")


class Vocabulary(NamedTuple):
    """The bytes of each id, whether all tokens end where a word does, and the model file of a
    ``sentencepiece`` tokenizer; a byte-level one follows from its tokens. Of those, the last
    ``special`` ones are never found in texts."""

    tokens: pa.Array
    by_word: bool
    model: bytes | None = None
    special: int = 0


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself where
    it is visible, else the next free one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def load_byte_level(path: str) -> Vocabulary:
    """A byte-level tokenizer from a JSON file of the ``tokenizers`` library.

    Its merges must be numbered in order and its texts split by ``PATTERN``, as is usual; then the
    numbers of the tokens say all about it. Others are refused.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    split, model = saved["pre_tokenizer"] or {}, saved["model"]
    pairs = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    special = {t["content"] for t in saved["added_tokens"]}
    names = sorted((i, name) for name, i in model["vocab"].items() if name not in special)
    if (split.get("type"), split.get("use_regex"), saved["normalizer"]) != ("ByteLevel", True, None) or [n for _, n in names[256:]] != pairs \
            or [i for i, _ in names] != list(range(len(names))):
        raise ValueError(f"not a plain byte-level vocabulary: {path}")
    table = byte_characters()
    tokens = [bytes(table[c] for c in name) for _, name in names] + [t.encode() for t in sorted(special)]
    return Vocabulary(pa.array(tokens, pa.binary()), True, special=len(special))


def load_sentencepiece(path: str) -> Vocabulary:
    """A tokenizer of the ``sentencepiece`` library, from its model file."""
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        body = file.read()
    model = SentencePieceProcessor(model_proto=body)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            tokens.append(bytes([int(piece[3:5], 16)]))
        else:
            tokens.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode())
    return Vocabulary(pa.array(tokens, pa.binary()), not any(b" " in t.lstrip(b" ") for t in tokens), body)


def encoder(vocabulary: Vocabulary) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to lists of ids, such that the tokens' bytes make a space and the text."""
    if vocabulary.model is None:
        from tiktoken import Encoding

        ranks = {token: i for i, token in enumerate(vocabulary.tokens.to_pylist()[:len(vocabulary.tokens) - vocabulary.special])}
        encode = Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda texts: [encode(" " + t) for t in texts]
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=vocabulary.model)
    return lambda texts: model.encode(texts, num_threads=1)


def spell(ids: list[list[int]], tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ids, where each text's begin, where each token ends in the joined bytes, and these bytes."""
    first = np.zeros(len(ids) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)), out=first[1:])
    flat = np.fromiter(chain.from_iterable(ids), np.int64, first[-1])
    data, offsets = W.text_bytes(tokens.take(pa.array(flat)).cast(pa.large_binary()))
    return flat, first, offsets[1:], data


def same_bytes(a: np.ndarray, a_bounds: np.ndarray, b: np.ndarray, b_bounds: np.ndarray) -> np.ndarray:
    """Whether each of the texts that lie back to back in ``a`` equals that in ``b``."""
    lengths = np.diff(a_bounds), np.diff(b_bounds)
    same = lengths[0] == lengths[1]
    places = np.flatnonzero(same)
    differ = np.flatnonzero(a[np.repeat(same, lengths[0])] != b[np.repeat(same, lengths[1])])
    same[places[np.searchsorted(np.cumsum(lengths[0][places]), differ, side="right")]] = False
    return same


def shared_ends(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """For each of the ascending ends ``a``, whether ``b`` has it too. The places ``known`` in
    ``a`` are given as shared; the last place is one of them."""
    shared = np.zeros(len(a), bool)
    shared[known] = True
    # Intervals of places whose last one is shared; the others are still to be searched.
    last = np.sort(known)
    begin = np.concatenate([[0], last[:-1] + 1])
    while len(begin):
        open_ = last > begin
        begin, last = begin[open_], last[open_]
        middle = (begin + last - 1) // 2
        cut = np.full(len(begin), -1)
        search = np.arange(len(begin))
        away = 0
        while len(search):
            # Places next to the middle first, then further out on both sides in turn.
            place = middle[search] + (away + 1) // 2 * (1 if away % 2 else -1)
            inside = (place >= begin[search]) & (place < last[search])
            end = a[np.where(inside, place, 0)]
            found = inside & (b[np.minimum(np.searchsorted(b, end), len(b) - 1)] == end)
            cut[search[found]] = place[found]
            away += 1
            search = search[~found & (away <= last[search] - begin[search] + 1)]
        split = cut >= 0
        shared[cut[split]] = True
        begin, last = np.concatenate([begin[split], cut[split] + 1]), np.concatenate([cut[split], last[split]])
    return shared


def pair_type(first: Vocabulary, second: Vocabulary) -> pa.DataType:
    return pa.int32() if len(first.tokens) * len(second.tokens) < 1 << 31 else pa.int64()


def align(texts: DataFrame, first: Vocabulary, second: Vocabulary, text: str = "text") -> DataFrame:
    """Every row of ``texts`` without its text, with the tokens of both tokenizers, aligned.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups between common ends. ``groups`` holds
    the ids: ``a1,a2|b1;a3|b2,b3`` are two groups. ``links`` has an entry per pair of tokens with
    overlapping ranges, ``id of the first * size of the second vocabulary + id of the second``.
    A null or empty text has no tokens, nor has one whose characters a tokenizer changes.
    Special tokens' strings are plain text. Earlier columns of these names are replaced.
    """
    ship_package(texts.sparkSession)
    kind = pair_type(first, second)
    added = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(), "links": pa.list_(kind)}
    passed = [c for c in texts.columns if c not in (text, *added)]
    rows = texts.select(F.struct(*passed).alias("row"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = encoder(first), encoder(second)
        labels = [pa.array([f"{i}{mark}" for i in range(len(v.tokens)) for mark in marks], pa.large_string())
                  for v, marks in ((first, ",|"), (second, ",;"))]
        labels = pa.concat_arrays(labels)
        for batch in batches:
            for part in W.slices(batch, most=SLICE_BYTES):
                texts = part.column("text").fill_null("")
                words, lengths = split_words(texts) if first.by_word and second.by_word else (texts, np.ones(len(texts), np.int64))
                known = words.dictionary_encode()
                columns = join_words(align_texts(known.dictionary, encoders, (first.tokens, second.tokens), labels), known.indices, lengths)
                yield pa.RecordBatch.from_arrays([part.column("row"), *(c.cast(t) for c, t in zip(columns, added.values(), strict=True))], ["row", *added])

    row_type = rows.schema["row"].dataType.simpleString()
    pair = "int" if kind == pa.int32() else "long"
    schema = f"row {row_type}, n_a long, n_b long, n_groups long, groups string, links array<{pair}>"
    return rows.mapInArrow(W.tidy(run), schema).select("row.*", *added)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, cut before each space that follows one, and the number in each text."""
    lists = pc.split_pattern(texts.cast(pa.large_string()), " ")
    odd = pc.match_substring_regex(texts, SPACES).to_numpy(zero_copy_only=False)
    if odd.any():
        places = np.flatnonzero(odd)
        cut = pa.array([WORD_END.split(texts[i].as_py()) for i in places.tolist()], lists.type)
        order = np.arange(len(texts))
        order[places] = len(texts) + np.arange(len(places))
        lists = pa.concat_arrays([lists, cut]).take(pa.array(order))
    return lists.flatten(), pc.list_value_length(lists).to_numpy()


def join_words(columns: list[pa.Array], words: pa.Array, lengths: np.ndarray) -> list[pa.Array]:
    """The columns of texts from those of their ``words``; a text with a word without tokens has none."""
    counts = [c.take(words).to_numpy() for c in columns[:3]]
    ends = np.cumsum(lengths)
    whole = np.diff(np.concatenate([[0], np.cumsum(counts[0] == 0)])[ends], prepend=0) == 0
    kept = np.repeat(whole, lengths)
    words = words.filter(pa.array(kept))
    ends = np.cumsum(np.where(whole, lengths, 0))

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])]

    groups, links = columns[3], columns[4]
    data, offsets = W.text_bytes(groups.take(words))
    text, stops = data.tobytes(), offsets[np.concatenate([[0], ends])].tolist()
    forms = [text[s:max(s, e - 1)] for s, e in zip(stops[:-1], stops[1:], strict=True)]
    found = links.take(words)
    at = sums(pc.list_value_length(found).to_numpy())
    return [*(pa.array(np.diff(sums(c[kept]))) for c in counts), pa.array(forms, pa.binary()).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(at, pa.int32()), found.flatten())]


def align_texts(texts: pa.Array, encoders: tuple, tokens: tuple[pa.Array, pa.Array], labels: pa.Array) -> list[pa.Array]:
    """The columns that ``align`` adds, for the words of one slice; each group in ``groups`` ends in ``;``."""
    bodies = texts.to_pylist()
    spelled = [spell(encode(bodies), table) for encode, table in zip(encoders, tokens, strict=True)]
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    want = W.text_bytes(pc.binary_join_element_wise(empty, texts.cast(pa.large_string()), space))
    whole = (W.byte_lengths(texts) > 0) & np.logical_and.reduce([same_bytes(*want, data, np.concatenate([[0], ends])[at]) for _, at, ends, data in spelled])
    ids, counts, ends = [], [], []
    for flat, at, end, _ in spelled:
        kept = np.repeat(whole, np.diff(at))
        ids.append(flat[kept])
        counts.append(np.where(whole, np.diff(at), 0))
        ends.append(np.cumsum(np.diff(end, prepend=0)[kept]))
    first = [np.concatenate([[0], np.cumsum(n)]) for n in counts]
    if len(ids[0]) == 0:
        none = np.zeros(len(bodies), np.int64)
        return [*map(pa.array, (none, none, none)), pa.array([b""] * len(bodies), pa.large_binary()), pa.array([[]] * len(bodies), pa.list_(pa.int64()))]

    shared = shared_ends(ends[0], ends[1], first[0][1:][whole] - 1)
    cuts = ends[0][shared]
    groups = np.concatenate([[0], np.cumsum(shared)])
    n_groups = np.diff(groups[first[0]])
    closes = [shared, np.isin(ends[1], cuts, assume_unique=True)]

    # In the text form, a group's ids of the first tokenizer precede those of the second.
    group = [np.cumsum(c) - c for c in closes]
    sizes = [np.bincount(g, minlength=len(cuts)) for g in group]
    places = [np.arange(len(ids[0])) + (np.cumsum(sizes[1]) - sizes[1])[group[0]], np.arange(len(ids[1])) + np.cumsum(sizes[0])[group[1]]]
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    order[places[0]] = 2 * ids[0] + closes[0]
    order[places[1]] = 2 * (len(tokens[0]) + ids[1]) + closes[1]
    data, offsets = W.text_bytes(labels.take(pa.array(order)))
    stops = offsets[first[0] + first[1]].astype(np.int64)
    forms = pa.Array.from_buffers(pa.large_binary(), len(bodies), [None, pa.py_buffer(stops), pa.py_buffer(data)])

    # Every stretch between neighbouring ends lies in one token of each, and no two in the same pair.
    every = np.sort(np.concatenate([ends[0], ends[1][~closes[1]]]), kind="stable")
    links = ids[0][np.searchsorted(ends[0], every)] * len(tokens[1]) + ids[1][np.searchsorted(ends[1], every)]
    at = pa.array(first[0] + first[1] - groups[first[0]], pa.int32())
    return [*map(pa.array, (*counts, n_groups)), forms, pa.ListArray.from_arrays(at, pa.array(links))]


def count_links(aligned: DataFrame, second: Vocabulary, common: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` without ``links``, with ``n_links``, ``n_best`` and ``count_sum``.

    A link counts as often as its pair of ids is linked in all of ``aligned``. ``count_sum`` adds
    that up over a row's links; ``n_best`` are the links to the id of the first
    vocabulary that their id of the second one is linked with most, ties included.

    ``aligned`` is read twice, so it should be a saved table. Counts of the most frequent pairs, at
    most ``common``, are sent to all tasks; links of other pairs are joined with theirs.
    """
    size = len(second.tokens)
    rows = aligned.withColumn("_id", F.monotonically_increasing_id())
    pairs = rows.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    pairs = materialize(pairs.withColumn("id_b", F.col("pair") % size))
    most = pairs.groupBy("id_b").agg(F.max("n").alias("most"))
    pairs = materialize(pairs.join(F.broadcast(most), "id_b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))

    # The lowest power of two that no more than ``common`` pairs reach.
    levels = dict(pairs.groupBy(F.floor(F.log2("n")).alias("level")).count().collect())
    level = max(levels, default=0) + 1
    while level and levels.get(level - 1, 0) <= common:
        level -= 1
        common -= levels.get(level, 0)
    table = pairs.filter(F.col("n") >= (1 << level)).toArrow().sort_by("pair")
    codes, numbers, best = (table.column(c).to_numpy() for c in ("pair", "n", "best"))
    passed = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            lists = batch.column("links")
            links, length = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
            owner = np.repeat(np.arange(len(length)), length)
            own, where = np.unique(links, return_inverse=True)
            at = np.minimum(np.searchsorted(codes, own), max(len(codes) - 1, 0))
            known = codes[at] == own if len(codes) else np.zeros(len(own), bool)
            n, top = (np.where(known, x[at], 0) if len(codes) else np.zeros(len(own), np.int64) for x in (numbers, best))
            rest = ~known[where]
            starts = np.concatenate([[0], np.cumsum(np.bincount(owner[rest], minlength=len(length)))])
            # Sums of whole numbers beyond 2**53 would lose digits in bincount.
            sums = np.concatenate([[0], np.cumsum(n[where], dtype=np.int64)])[np.concatenate([[0], np.cumsum(length)])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("_id"), pa.array(length.astype(np.int64)), pa.array(np.bincount(owner[top[where] > 0], minlength=len(length))),
                 pa.array(np.diff(sums)), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(links[rest].astype(np.int64)))],
                ["row", "_id", "n_links", "n_best", "count_sum", "rest"])

    packed = rows.select(F.struct(*passed).alias("row"), "_id", "links")
    row_type = packed.schema["row"].dataType.simpleString()
    found = materialize(packed.mapInArrow(W.tidy(look_up), f"row {row_type}, _id long, n_links long, n_best long, count_sum long, rest array<long>"))
    more = found.select("_id", F.explode("rest").alias("pair")).join(pairs, "pair").groupBy("_id").agg(
        F.sum("n").alias("more"), F.sum(F.col("best").cast("long")).alias("more_best"))
    return found.join(more, "_id", "left").select(
        "row.*", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))
