"""Alignment of two tokenizers over a corpus: which token of one ends where a token of the other ends.

Both tokenizers cut the same bytes. Where a token of each ends at one byte, the two are linked; the
tokens between two such places form a group. How often an id of one is linked with an id of the
other, over all documents, tells which tokens stand for each other.

No token of either kind reaches over a single space between two words, so texts are cut there. Words
recur: a task gives each to the tokenizers once and keeps its ids.

Each pair of linked ids has postings: for every block of documents a compressed bitmap of those that
hold the pair, and further bitmaps, one for each binary digit, of how often they repeat it. Blocks
share no document, so the bitmaps of a pair are merged by listing them; their set bits count its
documents, and weighted by digit its links. The same postings carry the counts back to the documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiframe.llm.bpe import gather, byte_letters
from wikiframe.session import work_dir

#: Links whose postings are built together, and the most documents a block can number.
BLOCK_LINKS, BLOCK_DOCUMENTS = 1 << 21, 1 << 16
#: Characters of text encoded at once.
SLICE_CHARS = 1 << 20
#: Characters of words whose ids are remembered before a worker starts anew.
REMEMBERED_CHARS = 1 << 22
#: A space between two words. White space in a row stays together, as does the sign that pieces have for a space.
BETWEEN = re.compile(r" (?=[^\s▁])(?<=[^\s▁] )")

COUNTED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTINGS = "token_a int, token_b int, digit int, n long, packed boolean, members binary"


class Tokenizers:
    """A byte-level and a piece tokenizer with the bytes that each id stands for."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            a[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        b = [self._piece(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_a, self.bytes_b = pa.array(a, pa.large_binary()), pa.array(b, pa.large_binary())
        self.size_a, self.size_b = np.array([*map(len, a)]), np.array([*map(len, b)])
        #: Decimal ids, each followed by the mark that stands after it inside and at the end of its side of a group.
        self.names = pa.array([f"{i}{mark}" for ids, end in ((a, "|"), (b, ";")) for i in range(len(ids)) for mark in (",", end)], pa.large_string())
        over = any(re.search("[^▁]▁", self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        #: Whether tokens end where words do.
        self.by_words = not over and self.a.pre_tokenizer is not None and len(self.a.pre_tokenizer.pre_tokenize_str(" a b")) == 2
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.remembered = 0
        #: For each tokenizer the ids of all words met, and where each word's begin.
        self.known = [(np.zeros(0, np.int32), np.zeros(1, np.int64)) for _ in range(2)]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all texts in a row, and which text each is from."""
        parts = [BETWEEN.split(t) if self.by_words else [t] for t in texts]
        words = list(chain.from_iterable(parts))
        if self.remembered > REMEMBERED_CHARS:
            self._forget()
        new = [w for w in set(words) if w not in self.codes]
        if new:
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
            self.remembered += sum(map(len, new))
            found = [x.ids for x in self.a.encode_batch([" " + w for w in new], add_special_tokens=False)], self.b.encode(new, num_threads=1)
            self.known = [
                (np.append(ids, np.fromiter(chain.from_iterable(lists), np.int32)), np.append(begin, begin[-1] + np.cumsum([*map(len, lists)])))
                for (ids, begin), lists in zip(self.known, found)]
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        text = np.repeat(np.arange(len(texts)), [*map(len, parts)])
        gathered = [gather(ids, begin, codes) for ids, begin in self.known]
        return [(ids.astype(np.int64), np.repeat(text, np.diff(ends))) for ids, ends in gathered]

    @staticmethod
    def _piece(piece: str) -> bytes:
        byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray]:
        """The COUNTED columns of non-empty texts, and of each link its text and its pair of ids as one number."""
        (a, doc_a), (b, doc_b) = self.encode(texts)
        source = [b" " + t.encode() for t in texts]
        same = _equal(self.bytes_a, self.size_a, a, doc_a, source) & _equal(self.bytes_b, self.size_b, b, doc_b, source)
        a, doc_a, b, doc_b = a[same[doc_a]], doc_a[same[doc_a]], b[same[doc_b]], doc_b[same[doc_b]]

        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.zeros((2, 1 + (end_a[-1] if len(a) else 0)), bool)
        ends[0, end_a] = ends[1, end_b] = True
        last_a, last_b = ends[1, end_a], ends[0, end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        groups = int(last_a.sum())
        before_a, before_b = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=groups))]) for g in (group_a, group_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group_a]] = 2 * a + last_a
        order[np.arange(len(b)) + before_a[group_b + 1]] = 2 * (len(self.size_a) + b) + last_b
        written = self.names.take(pa.array(order))
        n_a, n_b = np.bincount(doc_a, minlength=len(texts)), np.bincount(doc_b, minlength=len(texts))
        place = np.frombuffer(written.buffers()[1], np.int64, len(order) + 1)[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        text = memoryview(written.buffers()[2] or b"")
        digests = [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(place[:-1], place[1:])]
        doc = doc_a[last_a]
        links = np.bincount(doc, minlength=len(texts))
        return [n_a, n_b, links, links, digests], doc, a[last_a] * len(self.size_b) + b[last_b]


def _equal(table: pa.Array, size: np.ndarray, ids: np.ndarray, doc: np.ndarray, source: list[bytes]) -> np.ndarray:
    """Whether the bytes of each text's tokens are the text."""
    joined = memoryview(table.take(pa.array(ids)).buffers()[2] or b"").cast("B")
    ends = np.cumsum(np.bincount(doc, size[ids], len(source)).astype(np.int64))
    return np.array([joined[i:j] == s for i, j, s in zip([0, *ends[:-1]], ends, source)], bool)


@cache
def _tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def postings(doc: np.ndarray, pair: np.ndarray, documents: int, width: int) -> Iterator[list[pa.Array]]:
    """The POSTINGS columns of a block of links.

    Digit 0 marks the documents that hold a pair; digit k those whose number of further links of
    the pair has 2^(k-1) in it. Members are 16-bit numbers, or one bit for each document of the
    block where that is shorter.
    """
    held, times = np.unique((pair << 16) | doc, return_counts=True)
    digit, chosen = 0, held
    while True:
        pairs, n = np.unique(chosen >> 16, return_counts=True)
        packed = n * 16 > documents
        row, member = np.repeat(np.arange(len(pairs)), n), chosen & 0xFFFF
        bits = np.zeros((int(packed.sum()), documents), bool)
        bits[(np.cumsum(packed) - 1)[row[packed[row]]], member[packed[row]]] = True
        bits = np.packbits(bits, axis=1)
        for some, data, sizes in ((~packed, member[~packed[row]].astype("<u2"), 2 * n[~packed]), (packed, bits, np.full(len(bits), bits.shape[1]))):
            if some.any():
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                members = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
                a, b = np.divmod(pairs[some].astype(np.int32), np.int32(width))
                yield [pa.array(a), pa.array(b), pa.array(np.full(len(a), digit, np.int32)), pa.array(n[some]), pa.array(packed[some]), members]
        if not ((times - 1) >> digit).any():
            return
        chosen = held[((times - 1) >> digit) & 1 == 1]
        digit += 1


def index(docs: DataFrame, byte_level: str, pieces: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode every text once; a table in the shared folder with a row for each document and the postings.

    Rows of documents have the kept columns (at least one) in `kept` and no token_a. A document is known by its
    block and its place there.
    """
    kept = docs.columns if keep is None else keep
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept"), F.col(f"`{text}`").cast("string").alias("text"))
    own = T._parse_datatype_string(f"block long, place int, {COUNTED}, {POSTINGS}")
    schema = T.StructType([T.StructField("kept", source.schema["kept"].dataType), *own.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tools = _tokenizers(byte_level, pieces)
        block, numbered, links = TaskContext.get().partitionId() << 32, 0, []
        target = pa.schema([pa.field("kept", pa.null()), *_arrow_fields(own)])

        def table(first, columns: dict) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            filled = [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in list(target)[1:]]
            return pa.RecordBatch.from_arrays([first, *filled], names=target.names)

        def flush(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            if sum(len(x) for x, _ in links):
                doc, pair = (np.concatenate(x) for x in zip(*links))
                for columns in postings(doc, pair, numbered, len(tools.size_b)):
                    for at in range(0, len(columns[0]), 1 << 15):
                        part = dict(zip(_names(POSTINGS), [x.slice(at, 1 << 15) for x in columns]))
                        n = len(part["n"])
                        yield table(pa.nulls(n, kind), {"block": pa.array(np.full(n, block)), **part})

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for lo, texts in _slices(batch.column(1)):
                if numbered + len(texts) > BLOCK_DOCUMENTS or sum(len(x) for x, _ in links) >= BLOCK_LINKS:
                    yield from flush(kind)
                    block, numbered, links = block + 1, 0, []
                whole = np.flatnonzero([bool(t) for t in texts])
                counted = [np.zeros(len(texts), np.int64) for _ in range(4)] + [np.full(len(texts), "", object)]
                if len(whole):
                    found, doc, pair = tools.align([texts[i] for i in whole])
                    for column, values in zip(counted, found):
                        column[whole] = values
                    links.append((whole[doc] + numbered, pair))
                n = len(texts)
                yield table(batch.column(0).slice(lo, n), {
                    "block": pa.array(np.full(n, block)), "place": pa.array(np.arange(numbered, numbered + n)),
                    **dict(zip(_names(COUNTED), map(pa.array, counted)))})
                numbered += n
        if kind is not None:
            yield from flush(kind)

    path = work_dir(docs.sparkSession, "alignment")
    source.mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _arrow_fields(schema: T.StructType) -> list[pa.Field]:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    return [pa.field(f.name, kinds[f.dataType.simpleString()]) for f in schema]


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Rows from a place on, about SLICE_CHARS characters and at most 4,096 rows at a time."""
    lo, part, size = 0, [], 0
    for value in texts:
        value = value.as_py()
        if part and (size + len(value or "") > SLICE_CHARS or len(part) == 4096):
            yield lo, part
            lo, part, size = lo + len(part), [], 0
        part.append(value)
        size += len(value or "")
    if part:
        yield lo, part


#: Links that a member of a bitmap stands for.
WEIGHT = "shiftleft(1L, greatest(digit - 1, 0))"


def pair_counts(indexed: DataFrame) -> DataFrame:
    """Of each linked pair of ids: n_documents that hold it, n_links, and whether token_b has no more frequent partner."""
    counts = (
        indexed.where("token_a is not null").groupBy("token_a", "token_b")
        .agg(F.sum(F.expr("if(digit = 0, n, 0)")).alias("n_documents"), F.sum(F.expr(f"n * {WEIGHT}")).alias("n_links")))
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("token_b")))


def document_scores(indexed: DataFrame, counts: DataFrame) -> DataFrame:
    """Of each document with links, by block and place: n_best links to a most frequent partner, and count_sum over all links."""
    found = (
        indexed.where("token_a is not null").select("token_a", "token_b", "block", "digit", "packed", "members")
        .join(counts, ["token_a", "token_b"]).select("block", "packed", "members", F.expr(f"if(best, {WEIGHT}, 0L)").alias("best"), F.expr(f"n_links * {WEIGHT}").alias("total")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, np.zeros((2, BLOCK_DOCUMENTS), np.int64)

        def result() -> pa.RecordBatch:
            place = np.flatnonzero(sums[1])
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(place), current), place.astype(np.int32), *sums[:, place])], names=["block", "place", "n_best", "count_sum"])

        for batch in batches:
            blocks = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            for lo, hi in zip(cuts, cuts[1:]):
                if hi > lo and blocks[lo] != current:
                    if current is not None:
                        yield result()
                    current = blocks[lo]
                    sums[:] = 0
                _add(batch.slice(lo, hi - lo), sums)
        if current is not None:
            yield result()

    return found.repartition("block").sortWithinPartitions("block").mapInArrow(run, "block long, place int, n_best long, count_sum long")


def _add(rows: pa.RecordBatch, sums: np.ndarray) -> None:
    """Add the values of postings to their members."""
    packed = rows.column(1)
    for bits, some in ((False, pc.invert(packed)), (True, packed)):
        part = rows.filter(some)
        if len(part):
            members = part.column(2).cast(pa.large_binary())
            ends = np.frombuffer(members.buffers()[1], np.int64, len(members) + 1, 8 * members.offset)
            data = np.frombuffer(members.buffers()[2], np.uint8)[ends[0]:ends[-1]]
            if bits:
                row, member = np.nonzero(np.unpackbits(data.reshape(len(part), -1), axis=1))
            else:
                row, member = np.repeat(np.arange(len(part)), np.diff(ends) // 2), data.view("<u2")
            for total, column in zip(sums, (3, 4)):
                np.add.at(total, member, part.column(column).to_numpy()[row])


def aligned(docs: DataFrame, byte_level: str, pieces: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """How the tokens of every document align under two tokenizers.

    The text after one space is encoded as plain text by the byte-level tokenizer, the text by the
    piece tokenizer, which adds that space itself. New columns: n_a, n_b tokens; n_groups between
    common ends; n_links; n_best, the links whose pair of ids is as frequent in the corpus as any
    of its piece token; count_sum, the frequencies of all links' pairs; groups_sha256 of the groups,
    written `a1,a2|b1;a3|b2,b3` in decimal ids.

    A text that is null or empty, or that one of the tokenizers does not give back byte for byte,
    has no tokens: zeros and ''. Each row counts as a document of its own, also if rows repeat. Of
    the kept columns (all by default), those named as a new one give way to it.
    """
    indexed = index(docs, byte_level, pieces, text, keep)
    new = [*_names(COUNTED)[:4], "n_best", "count_sum", "groups_sha256"]
    kept = [f"kept.`{f.name}`" for f in indexed.schema["kept"].dataType if f.name.lower() not in new]
    scores = document_scores(indexed, pair_counts(indexed))
    return indexed.where("place is not null").join(scores, ["block", "place"], "left").select(
        *kept, *[F.coalesce(c, F.lit(0)).alias(c) if c in ("n_best", "count_sum") else F.col(c) for c in new])
