"""Quality rules: text statistics and a decision list learned from labelled ones.

Sequential covering learns one rule at a time. A rule is a conjunction of thresholds on the
statistics; it grows on two thirds of the sample while it gains on the rejected texts, is
pruned on the other third, and the texts it covers leave the sample. The rules become one
ordered conditional expression, so applying them is plain DataFrame work and anyone can read
why a text was dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filefeed.llm import words as W
from filefeed.llm.samples import labelled_rows
from filefeed.session import ship_package

SYMBOLS = b"#*$%&|<>"
SPAN = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text: words, their characters, symbols, lines equal to an earlier
    one, words in 8-word spans that repeat, capitals A-Z and exclamation or question marks."""
    n = len(texts)
    found = W.words(texts, fold=False)
    data, offsets = W.text_bytes(texts)
    owner = np.repeat(np.arange(n), np.diff(found.first))

    def per_text(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind), offsets))

    # Outside words are only ASCII white space characters.
    characters = per_text((data & 0xC0) != 0x80) - per_text(np.isin(data, list(W.WHITE_SPACE)))
    lines = W.words(texts, b"\n", fold=False)
    filled = np.searchsorted(found.start, lines.end) > np.searchsorted(found.start, lines.start)
    line_owner = np.repeat(np.arange(n), np.diff(lines.first))[filled]
    distinct = np.unique(np.stack([line_owner.astype(np.uint64), lines.hashes[filled]]), axis=1)[0] if filled.any() else np.zeros(0, np.uint64)
    duplicates = np.bincount(line_owner, minlength=n) - np.bincount(distinct.astype(np.int64), minlength=n)

    spans = W.shingles(found.hashes, SPAN)
    inside = np.flatnonzero(owner[:len(spans)] == owner[SPAN - 1:]) if len(spans) else np.zeros(0, np.int64)
    keys = W.mix(spans[inside] + owner[inside].astype(np.uint64) * W.BASE)
    order = np.argsort(keys)
    twin = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][twin]] = True
    again[order[:-1][twin]] = True
    steps = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(steps, inside[again], 1)
    np.add.at(steps, inside[again] + SPAN, -1)
    repeated = np.bincount(owner[np.cumsum(steps[:-1]) > 0], minlength=n)
    return dict(zip(COUNTS, (np.diff(found.first), characters, per_text(np.isin(data, list(SYMBOLS))), duplicates, repeated,
                             per_text((data >= 65) & (data <= 90)), per_text((data == 33) | (data == 63))), strict=True))


def with_counts(texts: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``texts`` with a column for each of ``COUNTS``, all 0 for a null or empty text; these
    replace earlier columns of their names. The text itself goes unless ``keep_text``."""
    ship_package(texts.sparkSession)
    texts = texts.drop(*COUNTS)
    passed = [f for f in texts.schema.fields if keep_text or f.name != text]
    schema = T.StructType([*passed, *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text):
                found = text_counts(part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in passed), *(pa.array(found[c], pa.int64()) for c in COUNTS)],
                    [*(f.name for f in passed), *COUNTS])

    return texts.mapInArrow(count, schema)


def measures() -> dict[str, Column]:
    """What rules test: the counts as shares, so that they mean the same for any length."""
    size = F.greatest(F.col("n_words"), F.lit(1))
    share = {c: F.col(c) / size for c in ("word_chars", "n_symbols", "n_repeat_words", "n_capitals", "n_marks")}
    return {"n_words": F.col("n_words").cast("double"), **{f"{c}_per_word": v for c, v in share.items()},
            "n_dup_lines": F.col("n_dup_lines").cast("double")}


def _covers(rule: list[Condition], values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), bool)
    for c in rule:
        out &= values[c.measure] > c.threshold if c.above else values[c.measure] <= c.threshold
    return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, steps: int) -> list[Condition]:
    """Conditions added one by one while they gain information on the bad texts."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while bad[inside].sum() < inside.sum() and len(rule) < 4:
        share = np.log2(bad[inside].mean())
        best, choice = 0.0, None
        for name, v in values.items():
            for threshold in np.unique(np.quantile(v[inside], np.linspace(0, 1, steps))):
                for above in (True, False):
                    own = inside & (v > threshold if above else v <= threshold)
                    hits = bad[own].sum()
                    gain = hits * (np.log2(hits / own.sum()) - share) if hits else 0.0
                    if gain > best + 1e-9:
                        best, choice = gain, Condition(name, above, float(threshold))
        if choice is None:
            break
        rule.append(choice)
        inside = _covers(rule, values)
    return rule


def learn_rules(texts: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                per_label: int = 4000, precision: float = 0.95, most_rules: int = 12) -> list[list[Condition]]:
    """Rules for texts labelled 0, learned from about ``per_label`` texts of each label.

    A rule must be right on ``precision`` of what it covers in the pruning part; learning
    ends after five in a row that are not, each over another split. Without texts of both labels there are no rules.
    """
    sample = labelled_rows(texts.select(key, text), labels, label, key, per_label)
    rows = with_counts(sample, text).select(key, label, *[v.alias(n) for n, v in measures().items()]).toPandas().sort_values(key)
    bad = rows[label].to_numpy() == 0
    if not 0 < bad.sum() < len(bad):
        return []
    values = {n: rows[n].to_numpy() for n in measures()}
    random = np.random.default_rng(5)
    left = np.ones(len(rows), bool)
    rules: list[list[Condition]] = []
    failed = 0
    while len(rules) < most_rules and failed < 5:
        part = random.integers(3, size=len(rows)) == 0
        grown, tested = left & ~part, left & part
        if bad[grown].sum() < 2:
            break
        rule = _grow({n: v[grown] for n, v in values.items()}, bad[grown], 40)

        def worth(r: list[Condition]) -> float:
            own = _covers(r, values) & tested
            return (2 * bad[own].sum() - own.sum()) / max(1, own.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        own = _covers(rule, values)
        if not rule or not (own & tested).any() or bad[own & tested].mean() < precision or bad[own & grown].mean() < precision:
            failed += 1
            continue
        failed = 0
        rules.append(rule)
        left &= ~own
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that covers a text, from 1; 0 where none does."""
    found = measures()
    out = None
    for i, rule in enumerate(rules, 1):
        test = F.lit(True)
        for c in rule:
            test &= found[c.measure] > c.threshold if c.above else found[c.measure] <= c.threshold
        out = F.when(test, i) if out is None else out.when(test, i)
    return F.lit(0) if out is None else out.otherwise(0)
