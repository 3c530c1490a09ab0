"""Token alignment against plain loops over every pair of tokens."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filefeed.llm import alignment
from filefeed.session import materialize


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.load_byte_level(f"{folder}/byte_bpe_50k.json"), alignment.load_sentencepiece(f"{folder}/piece_bpe_32k.model")


def plain(text, vocabularies):
    """Ids of both tokenizers, their groups as text and all linked pairs."""
    spans = []
    for v in vocabularies:
        ids = alignment.encoder(v)([text])[0] if text else []
        at, own = 0, []
        for i in ids:
            own.append((at, at := at + len(v.tokens[i].as_py()), i))
        if text and b"".join(v.tokens[i].as_py() for i in ids) != b" " + text.encode():
            return [], [], "", []
        spans.append(own)
    a, b = spans
    links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    cuts = sorted({x[1] for x in a} & {y[1] for y in b})
    groups = ["|".join(",".join(str(t[2]) for t in own if start < t[1] <= end) for own in spans) for start, end in zip([0, *cuts], cuts)]
    return a, b, ";".join(groups), links


ODD = [None, "", " ", "  two  spaces ", "\n\t", "a▁b", "<|endoftext|> and <s>", "天气很好，今日大雨。", "naïve ﬁ", "😀😀 👩‍👩‍👧", "x" * 300, "\x00\x01", "it's 12,345.67"]


def test_alignment_equals_plain_loops(spark, texts, vocabularies):
    some = [t for _, t in texts if t is None or len(t) < 900][::3] + ODD
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(some)], "doc_id long, text string, n_a int").repartition(3)
    saved = materialize(alignment.align(table, *vocabularies))
    want = [plain(t, vocabularies) for t in some]
    found = {r.doc_id: r for r in saved.collect()}
    assert len(found) == len(some)
    for i, (a, b, groups, links) in enumerate(want):
        r = found[i]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (len(a), len(b), groups, groups.count(";") + 1 if groups else 0)
        assert Counter(divmod(x, 32000) for x in r.links) == Counter(links)

    counts = Counter(pair for *_, links in want for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    sums = [(i, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links)) for i, (*_, links) in enumerate(want)]
    # With few common pairs, most links are counted by a join.
    for common in (alignment.COMMON_PAIRS, 20, 0):
        got = alignment.count_links(saved, vocabularies[1], common).select("doc_id", "n_links", "n_best", "count_sum")
        assert sorted(map(tuple, got.collect())) == sums


def test_empty_tables_align(spark, no_docs, vocabularies):
    saved = materialize(alignment.align(no_docs, *vocabularies))
    assert alignment.count_links(saved, vocabularies[1]).count() == 0
    assert saved.filter(F.col("n_a") > 0).count() == 0


def test_ids_equal_those_of_the_vocabularys_own_library(texts, vocabularies):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    bodies = [t for _, t in texts if t] + [t for t in ODD if t]
    assert alignment.encoder(vocabularies[0])(bodies) == [tokenizer.encode(" " + t, add_special_tokens=False).ids for t in bodies]
    with pytest.raises(ValueError):
        alignment.load_byte_level(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
