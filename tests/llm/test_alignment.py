"""Alignment of two tokenizers against a plain version over made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wikiframe.llm import alignment, jobs
from wikiframe.llm.bpe import byte_letters

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD = [None, "", " ", "a", "\n\n", "<|endoftext|> and <s>", "a▁b", "漢字🎉 naïve  café\t", "\x00\x01", "x" * 5000, "<0x41>"]


def plain(texts):
    a, b = Tokenizer.from_file(jobs.tokenizer(file=FILES[0])), SentencePieceProcessor(model_file=jobs.tokenizer(file=FILES[1]))
    a.encode_special_tokens = True
    byte = {letter: i for i, letter in enumerate(byte_letters())}
    found, counts = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], []))
            continue
        ends_a, ends_b = (list(accumulate(map(len, x))) for x in (bytes_a, bytes_b))
        groups, links, before = [], [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            sides = [[i for i, e in zip(ids, ends) if before < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            links.append((sides[0][-1], sides[1][-1]))
            before = end
        found.append((ids_a, ids_b, groups, links))
        counts.update(links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return [
        (len(x), len(y), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for x, y, groups, links in found], counts


def test_alignment_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_CHARS", 400)
    words = "the a cat's naïve tokenization Überraschung of 1234 dogs, running!  and\n\nso on é".split(" ")
    texts = ODD + [" ".join(random.Random(i).choices(words, k=40)) for i in range(150)]
    docs = spark.createDataFrame([(i, t, "kept", 0) for i, t in enumerate(texts)], "doc_id long, text string, block string, N_A int").repartition(3)
    files = [jobs.tokenizer(file=file) for file in FILES]
    expected, counts = plain(texts)
    got = alignment.aligned(docs, *files)
    assert got.columns == ["doc_id", "text", "block", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r.doc_id: tuple(r)[3:] for r in got.collect()} == dict(enumerate(expected))
    pairs = alignment.pair_counts(alignment.index(docs, *files, keep=["doc_id"])).collect()
    assert {(r.token_a, r.token_b): r.n_links for r in pairs} == counts and all(0 < r.n_documents <= r.n_links for r in pairs)
    assert alignment.aligned(docs.limit(0), *files).count() == 0


def test_postings_hold_every_link(monkeypatch):
    random_ = np.random.default_rng(1)
    doc, pair = random_.integers(0, 300, 20000), random_.integers(0, 40, 20000) ** 2
    pair[:9000] = 7  # held by all documents, many times
    sums = np.zeros((2, 300), np.int64)
    for a, b, digit, n, packed, members in alignment.postings(doc, pair, 300, 10):
        weight = [1 << max(d - 1, 0) for d in digit.to_pylist()]
        values = [alignment.pa.array(np.array(weight) * (a.to_numpy() * 10 + b.to_numpy())), alignment.pa.array(weight)]
        alignment._add(alignment.pa.RecordBatch.from_arrays([a, packed, members, *values], names=["block", "packed", "members", "best", "total"]), sums)
    assert (sums[0] == np.bincount(doc, pair, 300)).all() and (sums[1] == np.bincount(doc, minlength=300)).all()


def test_each_word_is_given_to_the_tokenizers_once():
    """Ids put together from those of single words are those of the whole text, whatever stands between words."""
    tools = alignment.Tokenizers(*[jobs.tokenizer(file=file) for file in FILES])
    parts = ["a", " ", "  ", "\n", "▁", "'s", "1", ".", "é", "漢", "\x1c", "\xa0", "　", "́", "\x00", "<s>", "<|endoftext|>", "the", " a", "\r\n"]
    texts = ["".join(random.Random(i).choices(parts, k=1 + i % 30)) for i in range(600)]
    whole = [x.ids for x in tools.a.encode_batch([" " + t for t in texts], add_special_tokens=False)], tools.b.encode(texts)
    for (ids, text), expected in zip(tools.encode(texts), whole):
        assert [ids[text == i].tolist() for i in range(len(texts))] == expected
    met = len(tools.codes)
    tools.encode(["one two one", "two  three one two"])
    assert len(tools.codes) - met == len({"one", "two", "two  three"})
