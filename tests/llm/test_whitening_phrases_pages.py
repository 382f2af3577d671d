"""Whitening, collocations and main text against numpy, plain counting and held-out pages.

All vectors, texts and pages here are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import collocations, main_text, whitening
from tablekit.llm.page_samples import labelled_pages
from tablekit.llm.page_tree import Page

# --- whitening -----------------------------------------------------------------------------


def by_numpy(vectors):
    """Integers, distinct ones, and covariance of usable vectors."""
    x = np.floor(256 * np.array(vectors, dtype=float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    return x, distinct, np.cov(distinct.T, bias=True)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 6)) * [3, 2, 1, .5, .5, .1]).tolist()
    good += good[:40]  # copies count once in the fit
    odd = [None, [], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "kept") for i, v in enumerate(good + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").repartition(5)
    usable = whitening.integer_vectors(df)
    assert usable.columns == ["vec_id", "embedding", "x"]
    model = whitening.fit(usable.select("x").distinct(), 3)
    x, distinct, covariance = by_numpy(good)
    values, vectors = np.linalg.eigh(covariance)
    assert model.rows == len(distinct) and model.sums == tuple(distinct.sum(axis=0))
    assert np.allclose(model.variances, values[::-1][:3], rtol=1e-12)
    assert np.allclose(np.abs(model.components @ vectors[:, ::-1][:, :3]), np.eye(3), atol=1e-10)
    got = {r.vec_id: r.w for r in usable.select("vec_id", whitening.whitened("x", model).alias("w")).collect()}
    assert sorted(got) == list(range(len(good)))
    expected = (x - distinct.mean(axis=0)) @ model.components.T / np.sqrt(model.variances)
    for i, w in got.items():
        assert np.allclose(w["values"], expected[i], atol=1e-9)
        assert int(w["deviation"]) == sum((len(distinct) * int(a) - int(s)) ** 2 for a, s in zip(x[i], distinct.sum(axis=0)))
    assert whitening.identity_error(usable.select("x").distinct(), model) < 1e-9


def test_equal_variances_give_components_at_right_angles(spark):
    corners = [list(c) for c in itertools.product((0, 1000), repeat=3)]  # the same variance everywhere
    model = whitening.fit(spark.createDataFrame([(c + [7],) for c in corners], "x array<long>"))
    assert len(model.components) == 3  # the fourth direction has no variance
    assert np.allclose(model.components @ model.components.T, np.eye(3), atol=1e-12)
    assert np.allclose(model.explained, 1 / 3)


def test_large_numbers_and_tables_without_rows(spark):
    big = spark.createDataFrame([([3 << 40, 1],), ([-(5 << 40), 2],), ([0, 9],)], "x array<long>")
    model = whitening.fit(big)
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov([[3 << 40, -(5 << 40), 0], [1, 2, 9]], bias=True))[::-1])
    assert big.select(whitening.whitened("x", model)["values"].alias("v")).count() == 3
    assert len(whitening.fit(big.where("false")).components) == 0
    assert len(whitening.fit(big.limit(1)).components) == 0


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    root = rng.integers(-50, 50, (5, 5)).astype(object)
    matrix = root @ root.T
    found = whitening.characteristic_polynomial(spark, matrix)
    for value in range(-3, 4):  # against fraction-free elimination
        shifted = [[value * (i == j) - int(matrix[i, j]) for j in range(5)] for i in range(5)]
        last = 1
        for k in range(4):
            for i in range(k + 1, 5):
                for j in range(k + 1, 5):
                    shifted[i][j] = (shifted[i][j] * shifted[k][k] - shifted[i][k] * shifted[k][j]) // last
            last = shifted[k][k]
        assert sum(c * value ** i for i, c in enumerate(found)) == shifted[4][4]


# --- collocations --------------------------------------------------------------------------

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows, longest):
    found, words = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL)):
            w = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(w)
            for k in range(1, longest + 1):
                found.update((lang or "und", tuple(w[i:i + k])) for i in range(len(w) - k + 1))
    return found, words


def plain_collocations(rows, longest, least, covered):
    found, words = plain_counts(rows, longest)
    candidates = {k: a for k, a in found.items() if a >= least and len(k[1]) > 1}
    gone = {(lang, p[i:i + k]) for (lang, p), a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= covered * candidates[lang, p[i:i + k]]}
    result = []
    for (lang, p), a in candidates.items():
        if (lang, p) not in gone:
            cuts = [(found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p))]
            left, right = min(cuts, key=lambda c: 1_000_000 * a * a // (c[0] * c[1]))
            result.append((lang, " ".join(p), a, left, right, words[lang], 1_000_000 * a * a // (left * right)))
    return sorted(result)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    vocabulary = [*"abcdefgh", "of", "The", "é", "x#", " ", "New York", "of the same"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice([" "] * 9 + [", ", "\n", "\t", ".", "  "]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "de", None, "und"])) for _ in range(200)]
    return rows + [(None, "en"), ("", None), ("the end " * 3000, "en"), (" .,\n", "fr")] + rows[:20]


def test_collocations_equal_plain_counting(spark, texts):
    df = spark.createDataFrame([(*row, "clash") for row in texts], "text string, lang string, phrase string").repartition(4)
    for longest, least, covered in ((3, 10, 50), (4, 2, 80), (2, 5, 50)):
        found = collocations.collocations(df, longest, least, covered)
        assert sorted(map(tuple, found.collect())) == plain_collocations(texts, longest, least, covered)
    assert collocations.collocations(df.where("false")).count() == 0


def test_phrases_of_a_word_index():
    rng = np.random.default_rng(4)
    ids = np.concatenate([[0], rng.integers(0, 5, 500), [0]]).astype(np.int32)
    expected = collections.Counter(
        tuple(ids[i:i + k].tolist()) for k in range(1, 6) for i in range(len(ids) - k + 1) if ids[i:i + k].all())
    found = {}
    for phrases in collocations.phrases_of(ids, 5):
        rows = list(zip(*(w.tolist() for w in phrases.words)))
        found.update(zip(rows, phrases.sizes.tolist()))
        assert len(set(rows)) == len(rows)
    assert found == expected


# --- main text -----------------------------------------------------------------------------

@pytest.fixture(scope="module")
def model():
    return main_text.Model(labelled_pages())


def test_main_text_of_pages_that_the_model_has_not_seen(model):
    pages = list(labelled_pages(300, seed=77))
    right = lines = common = 0
    for html in pages:
        page = Page(html)
        expected = [t[0] for t, s in zip(page.texts, main_text.labels(page)) if t and s == main_text.MAIN]
        found = main_text.main_texts([re.sub("data-main|data-other", "", html)], model)[0].split("\n")
        right += found == expected
        lines += len(expected) + len(found)
        common += 2 * len(set(found) & set(expected))
    assert right / len(pages) > 0.85 and common / lines > 0.97


def test_messages_give_the_exact_marginals(model):
    pages = [Page("<div class=content><h1>Abc</h1><p>Some text.</p></div><nav><a>x</a></nav>"), Page("<p>one two")]
    found = model.marginals(pages)
    page = pages[0]
    own = [model._known(tuple(main_text.text_looks(*t))) if t else model._blocks(*b, x)
           for b, t, x in zip(page.blocks, page.texts, page.linked)]
    total = np.zeros((len(own), 3))
    for states in itertools.product(range(3), repeat=len(own)):  # every joint state
        weight = model.first[states[0]] + sum(o[s] for o, s in zip(own, states))
        weight += sum(model.moves[main_text.kind_of(page.blocks[i]), states[page.parents[i]], states[i]] for i in range(1, len(own)))
        total[np.arange(len(own)), states] += np.exp(weight)
    assert np.allclose(found[:len(own)], total / total.sum(axis=1, keepdims=True), atol=1e-9)


def test_found_pages_are_read_as_browsers_do(spark):
    article = ("<p>One &amp; two&nbsp;&lt;b&gt; <b>bold</b>text<br>next\n line.<p>Second <a href='x>y'>link</a> &copy"
               "<ul><li>first point of it<li>second</ul><script>var a = '</p>';</script><!-- <p>no</p> --><p>5 < 6 and more of this.")
    html = [f"<html><body><nav><ul><li><a>Home</a></ul></nav><article><h1>Head</h1>{article}</article><div class='ad'>Buy it now.</div>",
            None, "", "no tags", "<", "<article><h1>A</h1><p>x</p>" + "<div>" * 3000, "<!-- open", "<article><p>Long text here. " + "word " * 50_000]
    df = spark.createDataFrame([(i, x, "gone", 1) for i, x in enumerate([*html, html[0]])], "page_id long, html string, text string, n_chars int")
    rows = main_text.with_main_text(df).orderBy("page_id").collect()
    assert [r.html for r in rows] == [*html, html[0]] and rows[0].n_chars == 1
    assert rows[0].text == rows[-1].text == ("Head\nOne & two <b> boldtext next line.\nSecond link ©\nfirst point of it\nsecond\n5 < 6 and more of this.")
    assert rows[1].text == rows[2].text == rows[6].text == "" and rows[7].text.count("word") == 50_000
    assert main_text.with_main_text(df.where("false")).count() == 0


def test_jobs_over_whole_tables(spark, sf_small):
    vectors = whitening.whitened_embeddings(spark, sf_small)
    assert dict(vectors.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double",
                                    "explained": "double", "identity_error": "double"}
    assert vectors.groupBy("vec_id").count().where("count != 4").count() == 0 and vectors.where("identity_error > 1e-4").count() == 0
    phrases = collocations.leading_collocations(spark, sf_small)
    assert phrases.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text", "lang").collect()]
    by_lang = collections.defaultdict(list)
    for row in plain_collocations(docs, 3, 10, 50):
        by_lang[row[0]].append((-row[6], -row[2], row[1].encode(), row))
    expected = [(row[0], i + 1, *row[1:]) for rows in by_lang.values() for i, (*_, row) in enumerate(sorted(rows)[:2000])]
    assert sorted(map(tuple, phrases.collect())) == sorted(expected)
    pages = main_text.pages_as_text(spark, sf_small)
    assert dict(pages.dtypes) == {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"}
    assert pages.where(F.col("n_chars") != F.char_length("text")).count() == 0
    assert pages.count() == spark.read.parquet(f"{sf_small}/pages.parquet").count()
