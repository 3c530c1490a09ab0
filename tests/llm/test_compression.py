"""Quality by compressed sizes, on held-out rows of invented texts."""

import random

from filefeed.llm import compression


def test_quality_is_learned_from_sizes(spark, docs, no_docs):
    rng = random.Random(6)
    good, bad = ("river stone cloud walk green early morning light", "BUY!! $$$ click* >>> free### now%%% win&&& prize|||")
    rows = [(i, " ".join(rng.choices((good if i % 3 else bad).split(), k=rng.randint(5, 200)))) for i in range(1500)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows] + [(None, 1), (3, None), (4, 9)], "doc_id long, quality int")
    model = compression.fit(texts.filter("doc_id < 1000"), labels.filter("doc_id < 1000"))
    found = compression.score(texts, model).filter("doc_id >= 1000").collect()
    assert sum((r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in found) >= 0.98 * len(found)
    odd = compression.score(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.quality_score <= 1 for r in odd)
    assert compression.score(no_docs, model).count() == 0


def test_a_missing_label_gives_a_fixed_score(spark, docs):
    for rows, want in (([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0)):
        model = compression.fit(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert {r.quality_score for r in compression.score(docs, model).collect()} == {want}
    few = compression.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int"))
    assert all(0 <= r.quality_score <= 1 for r in compression.score(docs, few).collect())
