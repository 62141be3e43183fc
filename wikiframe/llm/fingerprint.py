"""Document fingerprints by one-permutation MinHash, in Spark SQL expressions only.

Every shingle of five words is hashed once. The hash's leading bits choose one of 256 bins and
each bin keeps its least hash. A bin that no shingle fell into borrows from a filled bin that a
random order of the bins, fixed for the empty one, puts first; so two texts borrow alike where
their bins are alike (optimal densification). Of every bin's hash the last four bits are kept,
packed into 16 longs. Unlike hashes agree in these bits once in 16 times, which the estimate of
likeness takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS, BITS = 256, 4
#: Empty bins try this many others by fixed rules before they rank all filled ones.
PROBES = [(2 * i * i + 37 * i + 53 | 1, 29 * i + 101) for i in range(8)]
#: Low 56 bits set: the value that marks an untouched bin.
UNTOUCHED = (1 << 56) - 1


def _let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and use it under a name in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def packed(text: str) -> Column:
    """Fingerprint of a text column as array<long>; all zero for texts without words, null for null."""
    words = f"split(trim(BOTH ' \\t\\n\\u000b\\u000c\\r' FROM lower({text})), '[ \\\\t-\\\\r]+')"
    run = ", ".join(f"get(w, i + {k})" for k in range(5))
    hashes = f"if(w[0] = '', array(), transform(sequence(0, greatest(size(w) - 5, 0)), i -> xxhash64({run})))"
    marks = f"transform(sequence(0, {BINS - 1}), i -> shiftleft(bigint(i), 56) | {UNTOUCHED})"
    # After sorting, the first value of each bin is its least hash, or the mark if it has none.
    least = _let("s", f"sort_array(concat(h, {marks}))", "filter(s, (x, i) -> i = 0 OR shiftrightunsigned(x, 56) != shiftrightunsigned(s[i - 1], 56))")
    filled = f"(x & {UNTOUCHED}) != {UNTOUCHED}"
    tries = " ".join(f"WHEN (b[(i * {a} + {c}) % {BINS}] & {UNTOUCHED}) != {UNTOUCHED} THEN b[(i * {a} + {c}) % {BINS}] & 15" for a, c in PROBES)
    ranked = "array_min(transform(f, y -> (xxhash64(i, shiftrightunsigned(y, 56)) & -16) | (y & 15))) & 15"
    codes = f"transform(b, (x, i) -> CASE WHEN {filled} THEN x & 15 {tries} ELSE {ranked} END)"
    pack = f"transform(sequence(0, {BINS * BITS // 64 - 1}), r -> aggregate(slice(c, r * 16 + 1, 16), 0L, (a, x) -> shiftleft(a, 4) | x))"
    with_filled = _let("f", f"filter(b, x -> {filled})", f"if(size(f) = 0, array_repeat(0L, {BINS * BITS // 64}), {_let('c', codes, pack)})")
    return F.expr(_let("w", words, _let("h", hashes, _let("b", least, with_filled))))


def text_form(fingerprint: str) -> Column:
    """A packed fingerprint as lowercase hexadecimal digits, one for each bin."""
    return F.expr(f"array_join(transform({fingerprint}, x -> lpad(lower(hex(x)), 16, '0')), '')")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two packed fingerprints, 0 to 1."""
    other = "x | shiftrightunsigned(x, 1) | shiftrightunsigned(x, 2) | shiftrightunsigned(x, 3)"
    unlike = f"aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0L, (n, x) -> n + bit_count(({other}) & {0x1111111111111111}))"
    chance = 1 / (1 << BITS)
    return F.expr(f"greatest(0D, ((1 - {unlike} / {BINS}D) - {chance}D) / {1 - chance}D)")


def successors(ids: DataFrame, key: str, bits: int = 64) -> DataFrame:
    """Each distinct id with the next larger one (null after the last): columns `key` and next.

    Ids are looked at in ranges of 65,536 numbers, and the ranges in turn, so no task orders
    more than that many, however the ids are spread. bits: those that the ids differ in.
    """
    ids = ids.select(F.col(key).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    return _successors(ids, bits).withColumnRenamed("id", key)


def _successors(ids: DataFrame, bits: int) -> DataFrame:
    if bits <= 16:
        return ids.withColumn("next", F.lead("id").over(Window.orderBy("id")))
    ranged = ids.withColumn("range", F.shiftright("id", 16))
    firsts = ranged.groupBy("range").agg(F.min("id").alias("first"))
    following = _successors(firsts.select(F.col("range").alias("id")), bits - 16)
    across = following.join(firsts, following["next"] == firsts["range"]).select(following["id"].alias("range"), "first")
    inside = ranged.withColumn("inner", F.lead("id").over(Window.partitionBy("range").orderBy("id")))
    return inside.join(across, "range", "left").select("id", F.coalesce("inner", "first").alias("next"))


def edited_pairs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """How the fingerprint of each text follows an edit that replaces its second half.

    The last floor(n_chars / 2) characters give way to the first as many (or all) of the next
    document's in ascending id, the first following the last. Returns the id, n_chars, SHA-256 of
    the edited text, both fingerprints, and the likeness of the text's to the edited text's and to
    the next document's. Null texts count as empty; rows without an id are left out; ids are unique.
    """
    base = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ends = base.agg(F.min("id"), F.max("id")).first()
    if ends[0] is None:
        ends = (0, 0)
    bits = 64 if ends[0] < 0 else max(1, ends[1].bit_length())
    marked = base.withColumn("print", packed("text"))
    order = successors(base, "id", bits).select(F.col("id").alias("before"), F.coalesce("next", F.lit(ends[0])).alias("id"))
    lengths = base.select(F.col("id").alias("before"), F.floor(F.length("text") / 2).cast("int").alias("half"))
    following = marked.join(order.join(lengths, "before"), "id").select(F.col("before").alias("id"), F.expr("left(text, half)").alias("head"), F.col("print").alias("next_print"))
    edited = (
        marked.join(following, "id").withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.expr("concat(left(text, int(n_chars - floor(n_chars / 2))), head)")).drop("text", "head")
        .withColumn("edited_print", packed("edited"))
    )
    return edited.select(
        F.col("id").alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), text_form("print").alias("fingerprint"),
        text_form("edited_print").alias("edited_fingerprint"), likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))
