"""Mixing documents to target shares by iterative proportional fitting.

The tokens of each combination of the margins' values (a cell) start with weight 1. In turn
for each margin, the cells of each value are scaled so that the value's share meets its
target, until all margins fit at once. A document's weight is then how often it should occur in a
sample as large as the corpus. Those that should occur less than once are drawn with that
probability; the others are all kept, and count for more in training. So a rare value
changes the weight of its own documents, not how many others are kept.

Cells are summed before any shuffle, so a value that holds most documents costs no more than
a rare one. The fitting works on cells only; the sums over a value's cells spill to disk where
they outgrow a task.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filefeed.operators.joins import broadcast_if_small, together_if_small
from filefeed.session import materialize

#: The margins of a document mix, with the power that tempers their present shares.
MARGINS = {"source": 0.8, "lang": 0.8, "topic": 0.8}


#: Letters of scripts written without spaces; each counts as a word. The wide range in front rules out most other letters at once.
UNSPACED = r"[\u0E00-\u9FFF&&[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]]"


def with_topic(texts: DataFrame, text: str = "text", topics: int = 8, keep_text: bool = True) -> DataFrame:
    """Adds ``n_tokens``, the words of the text, and ``topic``, one of ``topics`` themes.

    Texts are compared by all their words, each weighted by how few texts of the table hold it,
    and k-means groups those that share the most. A theme's number is the hash of its heaviest
    word, so it does not depend on the order in which themes are found. Texts without words, and
    nulls, look alike. Replaces earlier columns of both names. ``keep_text=False`` leaves out the text,
    which then is not saved with the terms either.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    count = F.size(F.array_remove(F.split(body, r"[\t-\r ]+"), ""))
    parted = F.when(body.rlike(UNSPACED), F.regexp_replace(body, f"({UNSPACED})", " $1 ")).otherwise(body)
    words = F.array_remove(F.split(F.lower(parted), r"[^\p{L}\p{M}]+"), "")
    hashed = HashingTF(numFeatures=1 << 14, binary=True, inputCol="_words", outputCol="_terms")
    counted = texts.withColumn("n_tokens", count.cast("long")).drop("topic")
    # Saved with their terms, so that texts are split into words once.
    counted = materialize(hashed.transform(counted.withColumn("_words", words)).drop("_words", *([] if keep_text else [text])))
    terms = counted.select("_terms")
    if terms.isEmpty():
        return counted.drop("_terms").withColumn("topic", F.lit(0))
    rarity = IDF(inputCol="_terms", outputCol="_weighted").fit(terms)
    unit = Normalizer(inputCol="_weighted", outputCol="_unit")
    # Left to choose a solver, k-means first reads all vectors to see that they are sparse.
    grouping = KMeans(k=topics, seed=0, maxIter=10, solver="row", featuresCol="_unit", predictionCol="_theme")
    themes = grouping.fit(unit.transform(rarity.transform(terms)))
    numbers: list[int] = []
    for center in themes.clusterCenters():
        numbers.append(next(int(i) for i in (-center).argsort(kind="stable") if int(i) not in numbers))
    found = counted
    for step in (rarity, unit, themes):
        found = step.transform(found)
    topic = F.get(F.array(*[F.lit(n) for n in numbers]), F.col("_theme"))
    return found.withColumn("topic", topic).drop("_terms", "_weighted", "_unit", "_theme")


#: Turns of fitting between two looks at the shares.
TURNS = 5


def _value(name: str) -> Column:
    """A column's value as a join key; null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def tempered_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Targets that lie between the present shares (``power`` 1) and equal ones (0)."""
    raised = cells.groupBy(margin).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("part"))
    whole = raised.agg(F.sum("part")).first()[0]
    return raised.select(margin, (F.col("part") / F.lit(whole or 1.0)).alias("share"))


def fit_weights(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, most_turns: int = 50) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``weight``, so that the weighted tokens of
    each margin's values have the shares in its table of ``targets`` (the margin, ``share``).

    Values without a target get weight 0, and the other targets are scaled to fill the rest.
    After every ``TURNS`` turns it stops if no share is off by more than ``tolerance`` of itself. Margins
    that nearly coincide can have targets that contradict each other; then it stops once further
    turns bring the worst share hardly closer, or after ``most_turns``.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("weight", F.lit(1.0))
    passed = cells.columns
    for i, (margin, target) in enumerate(targets.items()):
        cells = cells.join(target.select(margin, F.col("share").alias(f"_share{i}")), margin, "left").fillna(0.0, [f"_share{i}"])
    cells = together_if_small(materialize(cells.withColumn("weight", F.lit(1.0))))
    before = None
    for _ in range(0, most_turns, TURNS):
        for _ in range(TURNS):
            for i, margin in enumerate(targets):
                now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(margin))
                by = F.coalesce(F.try_divide(F.col(f"_share{i}") * total, now), F.lit(0.0))
                cells = cells.withColumn(f"_by{i}", by).withColumn("weight", F.col("weight") * F.col(f"_by{i}"))
        cells = together_if_small(materialize(cells))
        off = [F.abs(F.col(f"_by{i}") - 1) for i in range(len(targets))]
        worst = cells.filter("weight > 0").agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0]
        if worst is None or worst <= tolerance or (before is not None and worst > 0.95 * before):
            break
        before = worst
    return cells.select(*passed, "weight")


def mix(texts: DataFrame, margins: dict[str, float], tokens: str = "n_tokens", key: str = "doc_id", seed: int = 0,
        targets: dict[str, DataFrame] | None = None, size: float = 1.0) -> DataFrame:
    """Every row of ``texts`` with ``weight``, ``probability``, ``sampled`` and ``training_weight``.

    ``margins`` names the columns to fit with the power of their tempered shares; tables in
    ``targets`` (the column as text, ``share``) replace these for their column. The sample has
    ``size`` times the tokens of ``texts`` and meets the targets if each sampled row counts
    ``training_weight`` times, which is 1 or more. A null is a value of its own. Rows without tokens count as one token, so they are neither lost
    nor favoured. The choice is a hash of ``key``, so a rerun takes the same rows.
    Earlier columns of the four names are replaced.
    """
    passed = [c for c in texts.columns if c not in ("weight", "probability", "sampled", "training_weight")]
    names = {m: f"_margin{i}" for i, m in enumerate(margins)}
    rows = texts.select(*passed, *[_value(m).alias(n) for m, n in names.items()])
    own = F.greatest(F.coalesce(F.col(tokens), F.lit(0)), F.lit(1)).cast("long")
    cells = materialize(rows.groupBy(*names.values()).agg(F.sum(own).alias("tokens")))
    wanted = {}
    for margin, power in margins.items():
        if targets and margin in targets:
            wanted[names[margin]] = targets[margin].select(_value(margin).alias(names[margin]), "share")
        else:
            wanted[names[margin]] = materialize(tempered_shares(cells, names[margin], power))
    cells = fit_weights(cells, wanted)
    cells = broadcast_if_small(cells.select(*names.values(), "weight"))
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    times = F.col("weight") * size
    return (rows.join(cells, list(names.values()), "left").drop(*names.values())
            .withColumn("probability", F.least(times, F.lit(1.0))).withColumn("sampled", place < F.col("probability"))
            .withColumn("training_weight", F.greatest(times, F.lit(1.0))))
