"""Classifiers, rules, scores, benchmark passages and mixing over small rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filefeed.llm import language, lattice, mixing, quality, toxicity, winnowing


def key(row):
    return tuple((x is not None, x) for x in row)


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    rng = random.Random(1)
    make = {"aa": ("ka", "to", "mi"), "bb": ("sch", "ung", "er"), "cc": ("ção", "lh", "os")}
    rows = [(i, " ".join("".join(rng.choices(make[lang], k=3)) for _ in range(12)), lang) for i in range(300) for lang in make]
    train = spark.createDataFrame(rows[:600], "doc_id long, text string, lang string")
    model = language.fit(train)
    test = spark.createDataFrame([*rows[600:], (1, None, None), (2, "12 !?", None), (3, "", "aa")], "doc_id long, text string, lang_pred string")
    found = language.identify(test, model).collect()
    assert len(found) == 303
    right = Counter(r.lang_pred == w[2] for r, w in zip(sorted(found, key=lambda r: (r.text is None, r.text or "")), sorted(rows[600:] + [
        (1, None, "und"), (2, "12 !?", "und"), (3, "", "und")], key=lambda r: (r[1] is None, r[1] or "")), strict=True))
    assert right[True] >= 300
    assert all(r.lang_rejected and r.lang_score == 0 for r in found if r.lang_pred == "und")


def test_no_labels_reject_everything(docs, no_docs):
    model = language.fit(no_docs)
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"und"}


def test_toxicity_learns_pairs_of_terms(spark):
    # Made-up words: only "grumf" and "people" together make a text toxic here.
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(2000):
        words = rng.choices(["alpha", "beta", "gamma", "delta"], k=6)
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, " ".join(words + ["grumf"] * a + ["people"] * b)))
        labels.append((i, int(a and b)))
    texts, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(texts.filter("doc_id < 1500"), marks.filter("doc_id < 1500"))
    found = toxicity.score(texts, model).filter("doc_id >= 1500").join(marks, "doc_id").collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in found) >= 0.98 * len(found)
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert all(0 <= r.toxicity <= 1 for r in odd)


def test_counts_equal_plain_loops(docs, texts):
    want = []
    for i, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        spans = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if spans[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)))
    found = quality.with_counts(docs).select("doc_id", *quality.COUNTS[:5]).collect()
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)


def test_rules_find_a_threshold(spark, no_docs):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["word", "other", "more"], k=40)) + " ###" * (i % 4 == 0) * 5) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in rows], "doc_id long, quality int")
    rules = quality.learn_rules(texts, labels)
    marked = quality.with_counts(texts).select("doc_id", quality.verdict(rules).alias("rule")).collect()
    assert all((r.rule > 0) == (r.doc_id % 4 == 0) for r in marked)
    assert quality.learn_rules(no_docs, labels.limit(0)) == []


def test_passages_equal_plain_search(spark, docs, texts):
    words = [re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower()) for _, t in texts]
    long = texts[300 - 300 + 8][1].split()
    items = [(1, " ".join(long[3:15])), (2, " ".join(long[5:12])), (3, "One"), (4, None), (5, "..."), (6, "not there at all"), (None, texts[2][1]), (10, texts[9][1])]
    windows = {}
    for i, text in items:
        w = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        for k in range(max(1, len(w) - 9) if w and i is not None else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    want = []
    for (i, _), w in zip(texts, words, strict=True):
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k:k + n])):
                    found |= own
                    hit.update(range(k, k + n))
        want.append((i, len(w), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = winnowing.find_passages(docs, table).select("doc_id", "n_words", "n_hit", "items").collect()
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)
    assert winnowing.find_passages(docs, table.limit(0)).filter("n_hit > 0").count() == 0


def test_likelihood_counts_and_base(docs, texts, no_docs):
    pieces = lattice.load_pieces()
    found = lattice.score(docs, F.col("doc_id") % 2 == 0, pieces).collect()
    tokens = [(i, [*(t or "").encode().lower().split(), b"\n"]) for i, t in texts]
    counts = Counter(w for i, own in tokens if i is not None and i % 2 == 0 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(((i, len(own), sum(w in counts for w in own), sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)) for i, own in tokens), key=key)
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found), key=key)
    assert [w[:3] for w in want] == [g[:3] for g in got]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])
    assert all(r.score < 0 and r.train_tokens == total for r in found)
    assert lattice.score(no_docs, F.lit(True), pieces).count() == 0


def test_lattice_sums_all_cuts():
    logs = {b"a": math.log(0.5), b"b": math.log(0.25), b"ab": math.log(0.25)}
    cuts = lattice.Cuts(lattice.Pieces(logs, logs, 2))
    assert math.exp(cuts.log_probability(b"ab")) == pytest.approx(0.25 * 0.5 + 0.5 * 0.5 * 0.25 * 0.5)
    assert math.exp(cuts.log_probability(b"aa")) == pytest.approx(0.5 * 0.5 * 0.5 * 0.5)


def test_words_recur_within_a_text(spark, docs):
    cases = [(x, n) for x in (1e-9, 0.3, 1.0, 40.0, 1e5) for n in (1, 2, 3, 50, 10**6)] + [(0.0, 1)]
    table = spark.createDataFrame([(math.log(x) if x else -5000.0, n) for x, n in cases], "log_x double, n int")
    found = [r[0] for r in table.select(lattice.log_rising(F.col("log_x"), F.col("n"))).collect()]
    assert found == pytest.approx([math.lgamma(x + n) - math.lgamma(x) if x else -5000.0 for x, n in cases], rel=1e-8, abs=1e-7)
    rows = spark.createDataFrame([(1, "same same same same"), (2, "same other third last")] + [(i, "same other third last") for i in range(3, 9)], "doc_id long, text string")
    urn, flat = ({r.doc_id: r.score for r in lattice.score(rows, F.lit(True), lattice.load_pieces(), own_words=n).collect()} for n in (5, 1e9))
    assert urn[1] > flat[1] and urn[2] < flat[2]


def test_mix_meets_its_targets(spark, docs, no_docs):
    rows = [(i, f"s{min(i % 10, 3)}", "en" if i % 3 else None, 10) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_tokens long")
    equal = spark.createDataFrame([(f"s{i}", 0.25) for i in range(4)], "source string, share double")
    found = mixing.mix(table, {"source": 1.0, "lang": 0.0}, targets={"source": equal})
    for margin, n in (("source", 4), ("lang", 2)):
        sums = [r[1] for r in found.groupBy(margin).agg(F.sum(F.col("n_tokens") * F.col("weight"))).collect()]
        assert sums == pytest.approx([30000 / n] * n, rel=2e-3)
    drawn = found.agg(F.sum("probability"), F.sum(F.col("sampled").cast("int"))).first()
    assert drawn[1] == pytest.approx(drawn[0], rel=0.1)
    assert mixing.mix(mixing.with_topic(docs), mixing.MARGINS).count() == docs.count()
    assert mixing.mix(mixing.with_topic(no_docs), mixing.MARGINS).count() == 0


def test_contradicting_targets_end_early(spark):
    # Both columns split the rows alike, but one target asks for halves and the other for 9 to 1.
    cells = spark.createDataFrame([("x", "p", 100), ("y", "q", 100)], "a string, b string, tokens long")
    targets = {"a": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "a string, share double"), "b": spark.createDataFrame([("p", 0.9), ("q", 0.1)], "b string, share double")}
    found = {r.a: r.weight for r in mixing.fit_weights(cells, targets).collect()}
    assert found == pytest.approx({"x": 1.8, "y": 0.2})


def test_more_turns_over_few_cells_need_no_more_jobs(spark, monkeypatch):
    cells = spark.createDataFrame([(a, b, 10 + 7 * (a == b)) for a in "xyz" for b in "xyz"], "a string, b string, tokens long").repartition(3)
    targets = {m: spark.createDataFrame([("x", 0.5), ("y", 0.3), ("z", 0.2)], f"{m} string, share double") for m in "ab"}
    jobs = []
    for turns in (1, 6):
        monkeypatch.setattr(mixing, "TURNS", turns)
        spark.sparkContext.setJobGroup(f"{turns} turns", "")
        found = mixing.fit_weights(cells, targets, most_turns=1).collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{turns} turns")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for m in "ab":
        assert sum(r.tokens * r.weight for r in found if r[m] == "x") == pytest.approx(0.5 * 111, rel=2e-3)
    assert jobs[0] == jobs[1]


def test_a_rare_value_does_not_thin_out_the_others(spark):
    rows = [(i, "en" if i % 4 else "de", 1000) for i in range(4000)] + [(4000, "fo", 1)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, n_tokens long")
    found = mixing.mix(table, {"lang": 0.8})
    drawn = {r.lang: r for r in found.filter("sampled").groupBy("lang").agg(
        F.count("*").alias("n"), F.sum(F.col("n_tokens") * F.col("training_weight")).alias("tokens")).collect()}
    assert drawn["fo"].n == 1 and drawn["de"].n == 1000 and drawn["en"].n > 2500
    parts = {"en": 3e6 ** 0.8, "de": 1e6 ** 0.8, "fo": 1.0}
    for lang, part in parts.items():
        assert drawn[lang].tokens == pytest.approx(4000001 * part / sum(parts.values()), rel=0.03)


def test_pieces_are_fitted_to_words_of_any_length(spark):
    # A sentence without spaces is one word of over 100 bytes.
    sentence = "天气很好" * 12
    first = {c: math.log(0.003) for c in [*(bytes([b]) for b in range(256)), *(c.encode() for c in "天气很好")]}
    fitted = lattice.adapt(lattice.Pieces(first, first, 3), spark.createDataFrame([(bytearray(sentence.encode()),)], "words binary"))
    assert fitted.later["好".encode()] > fitted.later[b"a"] + 1


def test_topics_follow_all_words_of_a_text(spark):
    rng = random.Random(5)
    subjects = ["river bridge water flood harbour vessel anchor current".split(), "violin concert melody singer chorus rhythm guitar opera".split(), "天气很好今日大雨"]
    rows = [(3 * i + k, ("" if k == 2 else " ").join(rng.choices(subject, k=30))) for i in range(60) for k, subject in enumerate(subjects)]
    found = mixing.with_topic(spark.createDataFrame(rows, "doc_id long, text string"), topics=3).collect()
    kinds = {(r.doc_id % 3, r.topic) for r in found}
    assert len(kinds) == 3 and len({topic for _, topic in kinds}) == 3


def test_topic_numbers_do_not_depend_on_partitions(spark):
    subjects = ("ship sail harbour anchor", "bread oven flour yeast", "goal match player league")
    rows = [(i, " ".join(f"{w} {w}" for w in subjects[i % 3].split()[i % 2:])) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    one, other = ({r.doc_id: r.topic for r in mixing.with_topic(table.repartition(n), topics=3).collect()} for n in (2, 5))
    assert one == other and len(set(one.values())) == 3


def test_topics_without_keeping_the_texts(spark):
    subjects = ("ship sail harbour anchor", "bread oven flour yeast", "goal match player league")
    table = spark.createDataFrame([(i, subjects[i % 3]) for i in range(30)], "doc_id long, text string").coalesce(1)
    whole, slim = (mixing.with_topic(table, topics=3, keep_text=keep) for keep in (True, False))
    assert slim.columns == ["doc_id", "n_tokens", "topic"]
    assert sorted(slim.collect()) == sorted(whole.drop("text").collect())
