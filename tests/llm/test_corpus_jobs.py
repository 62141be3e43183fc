"""The corpus operators against plain versions of themselves, on small rows that the tests build."""

from __future__ import annotations

import hashlib
import math
import os
import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wikiframe.llm import bpe, fingerprint, jaccard, jobs, language_model, lengths, nearest, quality, render, toxicity, words

#: Made-up texts with what documents seldom hold: none at all, blanks, special tokens, other scripts, one endless word.
ODD = [None, "", "  \n ", "a", "<|endoftext|>Hi <|startoftext|>", "ΑΣ ΣΑΣ it's we'RE", "x" * 3000 + "é" * 50, "½ ²³ 漢字 🎉🎉 \x1c b", "no break　space", "one two three four"]


def prose(seed: int, words: int) -> str:
    """Invented words in a random order."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["the", "an", "in", "or", "st", "ea", "wh"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


def documents(spark, texts, ids=None):
    """Documents with a column named as an output of most operators is."""
    rows = [(i, t, "kept") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, Score string").repartition(3)


def byte_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def test_encoding_equals_the_tokenizers_library(spark):
    path = jobs.tokenizer()
    texts = ODD + [prose(i, 80) for i in range(20)] + ["".join(random.Random(i).choices("ab the<|>é \n1't🎉", k=200)) for i in range(60)]
    known = Tokenizer.from_file(path)
    rows = bpe.with_ids(documents(spark, texts), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == known.decode(ids, skip_special_tokens=False)


def test_long_and_short_words_merge_alike():
    vocabulary = bpe.Vocabulary(jobs.tokenizer())
    words = ["".join(random.Random(i).choices("theinarst", k=40)) for i in range(50)]
    symbols = vocabulary.inner[np.array([list(w.encode()) for w in words])]
    symbols[:, -1] = vocabulary.final[[ord(w[-1]) for w in words]]
    expected = [bpe._merge_long(row, vocabulary) for row in symbols.tolist()]
    assert [[x for x in row if x >= 0] for row in bpe._merge_rows(symbols, vocabulary).tolist()] == expected


def test_length_histogram(spark):
    sizes = [0, 3, 3, 5000, 9000, 9000, 70000]
    rows = {r.length: r for r in lengths.length_histogram(spark.createDataFrame([(n,) for n in [*sizes, None]], "n_tokens long")).collect()}
    assert sorted(rows) == sorted(set(sizes))
    for length, row in rows.items():
        assert row.documents == sizes.count(length) and row.total_tokens == sum(sizes)
        assert row.documents_longer == sum(n > length for n in sizes) and row.tokens_longer == sum(n for n in sizes if n > length)
        assert row.truncated_tokens == sum(min(n, length) for n in sizes)
        assert row.share == pytest.approx(sum(n <= length for n in sizes) / len(sizes))


def similar_classes(texts):
    """Smallest id of each class by comparing all pairs."""
    sets = []
    for text in texts:
        words = byte_words(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label, list(map(len, sets))


@pytest.mark.parametrize("chunk", [jaccard.CHUNK, 1500])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(jaccard, "CHUNK", chunk)  # the smaller one deals a group out to many tasks
    base, pick = prose(1, 120).split(), random.Random(5)
    texts = ODD + ["A b c d E", "a B c d e", "a b c d e f"]
    for i in range(60):  # edited copies, some of them far from the first
        words = list(base)
        for _ in range(i // 6):
            words[pick.randrange(120)] = f"new{pick.random()}"
        texts.append(" ".join(words))
    passage = prose(2, 60)
    texts += [f"{prose(100 + i, 30)} {passage}" for i in range(20)] + [prose(200 + i, 50) for i in range(20)] * 2
    label, sizes = similar_classes(texts)
    got = {r.doc_id: r for r in jaccard.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == sizes


def test_near_duplicates_of_texts_longer_than_half_a_chunk(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK", 300)  # two chunks a pair, of which one often stays empty
    texts = [f"{prose(i, 200)} {end}" for i in range(16) for end in ("one", "two")]
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    texts = [prose(i, 60) for i in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1] + " end"), (None, texts[2]), (None, texts[2]), (None, texts[3]), (4, texts[3] + " end"),
            (5, texts[4]), (5, texts[4]), (None, texts[5]), (None, texts[5] + " end"), (6, ""), (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [tuple(r) for r in jaccard.without_copies(docs).collect()]
    last = [r for r in left if r in rows[9:11]]
    assert len(last) == 1
    assert Counter(left) == Counter([rows[0], rows[1], rows[3], rows[6], rows[7], rows[11], rows[12], *last])
    classes = Counter((r.doc_id, r.component_id) for r in jaccard.near_duplicates(docs).collect())
    assert classes == Counter({(1, 1): 2, (2, 1): 1, (None, None): 4, (None, 4): 1, (4, 4): 1, (5, 5): 2, (6, 6): 1, (7, 7): 2})


def test_nearest_equals_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = {i: [float(x) for x in pick.integers(-9, 9, 6)] for i in range(900)}
    vectors |= {i: vectors[5] for i in range(900, 960)}
    bad = [(1000, None), (1050, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1100, [float("nan")] * 6), (1150, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), *bad], "id long, vector array<double>")
    got = {}
    for r in nearest.top_k(rows.where("id % 50 = 0"), rows, 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    assert set(got) == {i for i in vectors if i % 50 == 0}
    for q, found in got.items():
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        assert [found[k] for k in sorted(found)] == [(i, -s) for s, i in scores]


def test_language_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TEXT", 4000)
    texts = ODD + [prose(i % 40, 60) for i in range(80)]
    held = {i for i in range(len(texts)) if i % 7 == 2}
    rows = language_model.score(documents(spark, texts), F.col("doc_id") % 7 == 2).collect()
    tokens = [[*byte_words(t), b" end"] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i not in held for w in t)
    total, kinds = sum(count.values()), len(count)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in held, len(own), total)
        assert row.n_known == sum(count[w] > 0 for w in own)
        assert row.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in own))
    assert sum(r.score - r.base_score for r in rows if r.held_out) > 0


def test_language_model_chances_sum_to_one():
    texts = pa.array(["a b a c", "b a", None])
    reading = language_model.read(texts)
    keys, which = np.unique(np.concatenate([reading.words, reading.pairs]), return_inverse=True)
    counts = np.bincount(which)
    words = counts[(keys & np.uint64(1)) == 0]
    # What may follow "a": each known word in turn, and one unknown word.
    options = language_model.read(pa.array(["a a", "a b", "a c", "a", "a unknown"]))
    every = np.union1d(keys, np.concatenate([options.words, options.pairs]))
    full = np.zeros(len(every), np.int64)
    full[np.searchsorted(every, keys)] = counts
    _, _, chance = language_model.Automaton(every, full, int(words.sum()), len(words)).walk(options)
    assert sum(10 ** chance[b + 1] for b in options.begin[:-1]) == pytest.approx(1)


@pytest.mark.parametrize("operator, label, bad", [(toxicity, "toxic", 1), (quality, "quality", 0)])
def test_classifiers_on_unseen_texts(spark, operator, label, bad):
    """Insults are made-up stems with changing ends; poor texts shout."""
    texts, marks = [], []
    for i in range(240):
        words = prose(i, 60).split()
        wrong = i % 4 == 0
        if wrong and operator is toxicity:
            words[10], words[40] = f"grumzag{words[1]}", f"grumzag{words[2]}"
        texts.append(" ".join(w.upper() + "!!" for w in words) if wrong and operator is quality else " ".join(words))
        marks.append(bad if wrong else 1 - bad)
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([*zip(range(240), marks), (3, None), (None, 1)], f"doc_id long, {label} int")
    model = operator.fit(docs, labels.where("doc_id < 160"), sample={0: 100, 1: 100})
    got = {r.doc_id: r.score for r in operator.score(docs, model, output="score").collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(texts) + len(ODD)
    assert np.mean([(got[i] >= 0.5) == marks[i] for i in range(160, 240)]) > 0.95
    assert got[240] == got[241]
    nothing = operator.fit(docs, labels.where("false"))
    assert {r.score for r in operator.score(docs, nothing, output="score").collect()} == {0.5}


def test_page_text():
    assert render.render(None) == render.render("") == render.render("<p hidden>x") == ""
    page = "<title>no</title><h1>A &amp; B</h1><p>One <b>two</b>\n three<p>four<br>five<ol start=3><li>x<li>y<ul><li>z</ul></ol>" \
           "<table><tr><th>Name<th>Qty<tr><td>Apples<td>3</table><div style='display:none'>no</div><script>'</p>'</script><!-- no -->end"
    assert render.render(page).split("\n") == ["A & B", "", "One two three", "", "four", "five", "", "3. x", "4. y", "", "   - z", "", "Name    Qty", "Apples  3", "", "end"]
    for start in ("<head><title>T</title>", "<html><head><meta charset=utf-8>\n<noscript><p>no</noscript><style>p {}</style>\n"):
        assert render.render(start + "<p>Hello") == render.render(start + "Hello") == render.render(start + "</head><body>Hello") == "Hello"
    assert render.render("<ul><li>" * 3000 + "deep").endswith("deep")
    assert render.render("<b>" * 3000 + "bold" + "<a title='") .startswith("bold")


def test_fingerprints_follow_the_likeness(spark):
    texts = ODD + [" ".join(prose(i, 200).split()[i % 3:]) for i in range(40)] + [prose(5, 200)] * 2
    rows = sorted(fingerprint.edited_pairs(documents(spark, texts, [i * 70_001 for i in range(len(texts))])).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts) and all(r.fingerprint for r in rows)

    def runs(text):
        words = byte_words(text)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    errors = []
    for i, row in enumerate(rows):
        own, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert row.n_chars == len(own) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = runs(own), runs(edited)
        errors.append(abs(row.near_edited - (len(a & b) / len(a | b) if a | b else 1)))
    assert np.mean(errors) < 0.05 and rows[-1].fingerprint == rows[-2].fingerprint and rows[-2].near_next == 1


def test_successors(spark):
    ids = [-5, 0, 1, 65_535, 65_536, 1 << 40, (1 << 62) + 3]
    got = {r.id: r.next for r in fingerprint.successors(spark.createDataFrame([(i,) for i in [*ids, 1, None]], "id long"), "id").collect()}
    assert got == dict(zip(ids, [*ids[1:], None]))


def test_pipeline_stages(spark):
    from corpus_pipeline import STAGES

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.table(spark, folder, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left < ids, name
        ids = left
    packed = STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids


def test_bags_of_features_are_packed_without_loss():
    """Made-up text with a word that stands more often than one packed entry can count."""
    text = "abc " * (quality.MOST_TIMES * 2 + 5) + "other words"
    (bag,) = quality._bags(pa.array([text]))
    assert bag.dtype.itemsize == 4
    slots, shares = quality._shares(bag)
    own = np.concatenate([found for found, _ in quality._features(*next(words.blocks(pa.array([text])))[2:])])
    expected, times = np.unique(own, return_counts=True)
    assert times.max() > 2 * quality.MOST_TIMES
    np.testing.assert_array_equal(slots, expected)
    np.testing.assert_array_equal(shares, (times / len(own)).astype(np.float32))
    assert len(next(quality._bags(pa.array([" "])))) == 0
