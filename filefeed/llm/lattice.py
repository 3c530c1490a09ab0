"""Language-model scores of texts: word counts backed by a subword lattice.

A word's probability sums over all ways to cut it into pieces of an existing vocabulary, by
a forward recursion over its characters in log space. The pieces' weights start from
the vocabulary's own scores and are then fitted to the corpus's distinct words. A word seen in training is a piece of its own too, weighted by its
count, so the lattice decides about rare and new words and the corpus about common ones.
Pieces do not cross white space, so the recursion runs once per distinct word of the corpus,
not per occurrence.

Words recur within a text far more often than their share of the corpus says. So each next word
comes from the corpus or repeats one of the text's words so far, the likelier the longer the text
is (a Polya urn). The probability of a text then follows from its word counts alone.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filefeed.llm import words as W
from filefeed.session import materialize, ship_package

#: The end of a text counts as a word; no real word holds white space.
END = b"\n"
COMMON_WORDS = 100_000
#: After as many words, a text's own words weigh as much as the corpus for the next one.
OWN_WORDS = 1600


class Pieces(NamedTuple):
    """Log weights of the pieces that begin a word and of those that continue one, the longest
    piece, and the chance that a word ends after a piece."""

    first: dict[bytes, float]
    later: dict[bytes, float]
    longest: int
    stop: float = 0.5


def load_pieces(path: str | None = None) -> Pieces:
    """Pieces of a sentencepiece model, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    Its scores fall by one per piece, from the most useful one on. A weight is the inverse of
    that rank, as word frequencies go. Single bytes are pieces too, so any word has a cut.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    first, later = {}, {}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
            continue
        piece, weight = model.id_to_piece(i), 1 / (10 - model.get_score(i))
        body = piece.removeprefix("▁").lower().encode()
        if body and b"\xe2\x96\x81" not in body:
            table = first if piece.startswith("▁") else later
            table[body] = table.get(body, 0.0) + weight
    out = []
    for table in (first, later):
        total = sum(table.values()) * 1.02
        table = {k: v / total for k, v in table.items()}
        for b in range(256):
            table[bytes([b])] = table.get(bytes([b]), 0.0) + 0.02 / 1.02 / 256
        out.append({k: math.log(v) for k, v in table.items()})
    return Pieces(out[0], out[1], max(map(len, [*first, *later])))


class Cuts:
    """The forward recursion over words. It keeps its values for the last word, so a sorted run
    of words costs only the bytes in which each differs from the one before."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.word = b""
        self.sums = [0.0]
        self.begins = [0]

    def read(self, word: bytes) -> None:
        """For each place in ``word``, the log of the summed probabilities of all cuts up to it
        (``sums``), and where the last piece of the likeliest one begins (``begins``)."""
        shared = 0
        for a, b in zip(word, self.word, strict=False):
            if a != b:
                break
            shared += 1
        first, later, longest = self.pieces.first, self.pieces.later, self.pieces.longest
        go_on = math.log(1 - self.pieces.stop)
        sums, begins = self.sums, self.begins
        del sums[shared + 1:], begins[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            terms, top, best = [], -math.inf, 0
            for begin in range(max(0, end - longest), end):
                weight = later.get(word[begin:end]) if begin else first.get(word[:end])
                if weight is not None:
                    term = sums[begin] + weight + (go_on if begin else 0.0)
                    terms.append(term)
                    if term > top:
                        top, best = term, begin
            sums.append(top if len(terms) == 1 else top + math.log(sum([math.exp(t - top) for t in terms])))
            begins.append(best)
        self.word = word

    def log_probability(self, word: bytes) -> float:
        """The natural log of the summed probabilities of all cuts of ``word``."""
        self.read(word)
        return self.sums[-1] + math.log(self.pieces.stop)

    def likeliest(self, word: bytes) -> Iterator[tuple[bool, bytes]]:
        """The pieces of the likeliest cut, from the last one on, and whether each continues the word."""
        self.read(word)
        end = len(word)
        while end:
            begin = self.begins[end]
            yield begin > 0, word[begin:end]
            end = begin


def adapt(pieces: Pieces, words: DataFrame, turns: int = 2) -> Pieces:
    """``pieces`` reweighted by their uses in the likeliest cuts of all distinct ``words``, in ``turns`` turns.

    New words resemble the distinct words of the corpus, not its frequent ones, so each
    counts once. Tasks return sums per piece, whose number the vocabulary bounds.
    """
    for _ in range(turns):
        def use(batches: Iterator[pa.RecordBatch], own: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            uses: Counter[tuple[bool, bytes]] = Counter()
            cuts = Cuts(own)
            for batch in batches:
                for word in batch.column(0).to_pylist():
                    uses.update(cuts.likeliest(word))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in uses], pa.bool_()), pa.array([k[1] for k in uses], pa.binary()),
                                              pa.array(list(uses.values()), pa.float64())], ["later", "piece", "n"])

        sums = words.mapInArrow(use, "later boolean, piece binary, n double").groupBy("later", "piece").agg(F.sum("n").alias("n")).toArrow()
        found = {(a, b): n for a, b, n in zip(*(sums.column(c).to_pylist() for c in ("later", "piece", "n")), strict=True)}
        tables = []
        for later, table in ((False, pieces.first), (True, pieces.later)):
            # A piece never used keeps a little of its first weight.
            counts = {k: found.get((later, k), 0.0) + math.exp(w) * 100 for k, w in table.items()}
            whole = math.log(sum(counts.values()))
            tables.append({k: math.log(n) - whole for k, n in counts.items()})
        begun, used = (sum(n for (later, _), n in found.items() if later in kinds) for kinds in ((False,), (False, True)))
        pieces = Pieces(*tables, pieces.longest, min(0.95, (begun + 1) / (used + 2)))
    return pieces


def log_rising(log_x: Column, n: Column) -> Column:
    """The natural log of ``x * (x + 1) * ... * (x + n - 1)`` for ``x > 0`` and a whole ``n > 0``."""
    def log_gamma(y: Column) -> Column:
        # Stirling's series, exact to nine digits from 7 on; smaller values come down from there.
        z = y + 6
        series = (z - 0.5) * F.log(z) - z + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
        return series - F.log(y * (y + 1) * (y + 2) * (y + 3) * (y + 4) * (y + 5))

    x = F.exp(log_x)
    return F.when(n == 1, log_x).otherwise(log_x + log_gamma(x + n) - log_gamma(x + 1))


def score(texts: DataFrame, learn: Column, pieces: Pieces, text: str = "text", own_words: float = OWN_WORDS) -> DataFrame:
    """Every row of ``texts`` without its text, with ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.

    Rows where ``learn`` holds give the word counts; a null counts as false. Words are runs
    without ASCII white space, A-Z folded, and each text has one end token. ``base_score`` is
    the sum of ``log10((c + 1) / (N + V + 1))``, ``score`` the model's log10 probability of the
    text, in which words recur the more, the smaller ``own_words`` is. A null text is an empty one. Earlier columns of these names are replaced.
    """
    ship_package(texts.sparkSession)
    passed = [c for c in texts.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    rows = texts.select(F.struct(*passed).alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.monotonically_increasing_id().alias("id"), F.col(text).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                words, numbers, first = [], [], [0]
                for body in part.column("text"):
                    found = Counter(body.as_buffer().to_pybytes().lower().split()) if body.is_valid else Counter()
                    found[END] = 1
                    words += found.keys()
                    numbers += found.values()
                    first.append(len(words))
                at = pa.array(first, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("row", "learn", "id")), pa.ListArray.from_arrays(at, pa.array(words, pa.binary())),
                     pa.ListArray.from_arrays(at, pa.array(numbers, pa.int32()))], ["row", "learn", "id", "words", "counts"])

    row_type = rows.schema["row"].dataType.simpleString()
    counted = materialize(rows.mapInArrow(count, f"row {row_type}, learn boolean, id long, words array<binary>, counts array<int>"))
    pairs = counted.select("id", "learn", F.explode(F.arrays_zip("words", "counts")).alias("x")).select("id", "learn", "x.*")
    types = materialize(pairs.groupBy("words").agg(
        F.sum(F.when(F.col("learn"), F.col("counts")).otherwise(0)).alias("c"), F.count("*").alias("texts")).repartitionByRange("words").sortWithinPartitions("words"))
    pieces = adapt(pieces, types.filter("c > 0").select("words"))
    total, distinct = types.filter("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = Cuts(pieces)
        for batch in batches:
            out = []
            for word, c in zip(batch.column("words").to_pylist(), batch.column("c").to_pylist(), strict=True):
                # The lattice has the weight of as many counts as there are distinct words.
                subword = cuts.log_probability(word) + math.log(distinct + 1)
                own = math.log(c) if c else -math.inf
                top = max(own, subword)
                out.append(top + math.log(math.exp(own - top) + math.exp(subword - top)) - math.log(total + distinct + 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("words", "c", "texts")), pa.array(out)], ["words", "c", "texts", "model"])

    weighed = materialize(types.mapInArrow(weigh, "words binary, c long, texts long, model double").select(
        F.xxhash64("words").alias("h"), "texts", (F.col("c") > 0).cast("int").alias("known"),
        F.log10((F.col("c") + 1) / F.lit(float(total + distinct + 1))).alias("base"), "model"))
    # Most pairs hold one of the most common words, whose number is fixed; only the rest is shuffled.
    common = materialize(weighed.orderBy(F.desc("texts"), "h").limit(COMMON_WORDS)).drop("texts")
    hashed = pairs.select("id", F.xxhash64("words").alias("h"), F.col("counts").alias("n"))
    sums = [F.sum("n").alias("n_tokens"), F.sum(F.col("n") * F.col("known")).alias("n_known"),
            F.sum(F.col("n") * F.col("base")).alias("base_score"), F.sum(log_rising(F.col("model") + math.log(own_words), F.col("n"))).alias("score")]
    parts = [hashed.join(F.broadcast(common), "h").groupBy("id").agg(*sums),
             hashed.join(F.broadcast(common.select("h")), "h", "left_anti").join(
                 weighed.drop("texts").join(F.broadcast(common.select("h")), "h", "left_anti"), "h").groupBy("id").agg(*sums)]
    scores = parts[0].union(parts[1]).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    chance = (F.col("score") - log_rising(F.lit(math.log(own_words)), F.col("n_tokens"))) / math.log(10)
    return counted.select("row", "id").join(scores, "id").select(
        "row.*", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", chance.alias("score"))
