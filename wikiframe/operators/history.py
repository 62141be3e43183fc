"""Revision-history transforms over a page_revisions DataFrame.

All inputs may hold repeated copies of a revision row; each function drops
them where counts depend on it. Aggregations combine map-side first, so a
page or a user holding a large share of all revisions costs one partial row
per task before the shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .pages import PAGE_KEY, distinct_revisions
from .sequences import scan


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def editor_key(contributor: Column) -> Column:
    """One string per editor: the user id of a registered edit, else the ip; NULL if hidden."""
    return (
        F.when(contributor["user_id"].isNotNull(), F.concat(F.lit("u:"), contributor["user_id"].cast("string")))
        .when(contributor["ip"].isNotNull(), F.concat(F.lit("ip:"), contributor["ip"]))
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Each page's highest rev_id with its rev_ts, sha1, deleted flag and revision count."""
    return revisions.groupBy(*PAGE_KEY).agg(
        F.max("rev_id").alias("rev_id"),
        F.max_by("rev_ts", "rev_id").alias("rev_ts"),
        F.max_by("sha1", "rev_id").alias("sha1"),
        F.max_by(F.col("text").isNull(), "rev_id").alias("text_deleted"),
        F.count_distinct("rev_id").alias("revisions"),
    )


def revisions_as_of(revisions: DataFrame, cutoff) -> DataFrame:
    """The revision each page had just before `cutoff` (a timestamp literal or Column)."""
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp")
    return (
        revisions.where(F.col("rev_ts") < cut)
        .groupBy(*PAGE_KEY)
        .agg(F.max("rev_id").alias("rev_id"), F.max_by("rev_ts", "rev_id").alias("rev_ts"))
    )


def page_creations(revisions: DataFrame) -> DataFrame:
    """Creator and time of each page's first (lowest rev_id) revision."""
    first = revisions.groupBy(*PAGE_KEY).agg(
        F.min("rev_id").alias("rev_id"),
        F.min_by("rev_ts", "rev_id").alias("created_ts"),
        F.min_by("contributor", "rev_id").alias("c"),
    )
    return first.select(
        *PAGE_KEY,
        "rev_id",
        "created_ts",
        F.coalesce(F.col("c.user_name"), F.col("c.ip")).alias("creator"),
        F.coalesce(F.col("c.user_name").isNull() & F.col("c.ip").isNotNull(), F.lit(False)).alias(
            "anonymous"
        ),
    )


def revision_size_deltas(revisions: DataFrame) -> DataFrame:
    """UTF-8 size of each revision and its change against its parent revision.

    Only revisions with a usable parent id take part in the join; first
    revisions (NULL or 0 parent, one per page) would otherwise all hash to
    the same join partition.
    """
    # Sizes are taken before copies are dropped, so that no text is shuffled.
    revs = distinct_revisions(
        revisions.select("wiki_db", "rev_id", "page_id", "parent_id", F.octet_length("text").cast("long").alias("bytes"))
    )
    parents = revs.select(
        "wiki_db", F.col("rev_id").alias("parent_id"), F.col("bytes").alias("parent_bytes")
    )
    with_parent = revs.where(F.col("parent_id") > 0)
    no_parent = revs.where(F.col("parent_id").isNull() | (F.col("parent_id") <= 0))
    joined = with_parent.join(parents, ["wiki_db", "parent_id"], "left").select(
        "wiki_db", "rev_id", "page_id", "bytes", (F.col("bytes") - F.col("parent_bytes")).alias("delta")
    )
    return joined.unionByName(
        no_parent.select("wiki_db", "rev_id", "page_id", "bytes", F.lit(None).cast("long").alias("delta"))
    )


def top_editors(revisions: DataFrame, k: int = 10) -> DataFrame:
    """The k registered users with the most edits per wiki (ties to the lower user_id).

    The rank filter lets Spark keep only a per-task top k before the shuffle.
    """
    edits = distinct_revisions(revisions).where(F.col("contributor.user_id").isNotNull())
    per_user = edits.groupBy("wiki_db", F.col("contributor.user_id").alias("user_id")).agg(
        F.max_by("contributor.user_name", "rev_id").alias("user_name"),
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("page_id").alias("pages"),
    )
    w = Window.partitionBy("wiki_db").orderBy(F.col("edits").desc(), F.col("user_id").asc())
    return (
        per_user.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("wiki_db", F.col("rank").cast("int"), "user_id", "user_name", "edits", "pages")
    )


def monthly_edit_activity(revisions: DataFrame) -> DataFrame:
    """Edits, editors, anonymous edits and edited pages per wiki and UTC month."""
    revs = distinct_revisions(revisions)
    return (
        revs.select(
            "wiki_db",
            "page_id",
            F.trunc(utc_date(F.col("rev_ts")), "month").alias("month"),
            editor_key(F.col("contributor")).alias("editor"),
            F.col("contributor.ip").alias("ip"),
        )
        .groupBy("wiki_db", "month")
        .agg(
            F.count(F.lit(1)).alias("edits"),
            F.count_distinct("editor").alias("editors"),
            F.count("ip").alias("anon_edits"),
            F.count_distinct("page_id").alias("pages"),
        )
    )


SESSION_GAP_SECONDS = 3600
# Scan bucket widths: one day of a user's edits; a range of 65,536 revision ids
# of a page; 4,096 runs of one checksum on a page.
DAY_SECONDS = 86_400
REV_ID_BUCKET = 1 << 16
RUN_BUCKET = 1 << 12


def editor_sessions(revisions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each registered editor: a gap above `gap_seconds` starts a new one.

    The ordered scan is cut into one-day buckets per user, so an account with
    a huge edit count (a bot) is spread over many tasks.
    """
    edits = (
        distinct_revisions(revisions)
        .where(F.col("contributor.user_id").isNotNull())
        .select("wiki_db", F.col("contributor.user_id").alias("user_id"), "rev_ts", "rev_id")
    )
    keys, order = ["wiki_db", "user_id"], ["rev_ts", "rev_id"]
    day = F.floor(F.unix_micros("rev_ts") / F.lit(DAY_SECONDS * 1_000_000))
    s1 = scan(edits, keys, order, day, lag_cols=["rev_ts"])
    gap = F.unix_micros("rev_ts") - F.unix_micros("prev_rev_ts")
    flagged = s1.withColumn(
        "new_session", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    ).drop("pos", "prev_rev_ts")
    numbered = scan(flagged, keys, order, day, sum_cols=["new_session"], prefix="s_")
    return numbered.groupBy("wiki_db", "user_id", F.col("s_cum_new_session").alias("session")).agg(
        F.min("rev_ts").alias("session_start"),
        F.max("rev_ts").alias("session_end"),
        F.count(F.lit(1)).alias("edits"),
    ).drop("session")


def identity_reverts(revisions: DataFrame) -> DataFrame:
    """Revisions restoring the exact content (sha1) of an earlier revision.

    The history of a page is cut into runs of consecutive equal checksums (a
    NULL checksum is a run of its own). A revision with checksum s reverts to
    the last revision of the latest earlier run with checksum s; the
    revisions strictly between the two are undone. The ordered scans are cut
    into revision-id ranges per page (and run ranges per checksum), so a page
    with a huge history is spread over many tasks.
    """
    revs = distinct_revisions(revisions).select("wiki_db", "page_id", "rev_id", "sha1")
    rev_bucket = F.floor(F.col("rev_id") / F.lit(REV_ID_BUCKET))
    s1 = scan(revs, PAGE_KEY, ["rev_id"], rev_bucket, lag_cols=["sha1"])
    new_run = F.when(
        F.col("sha1").isNull() | F.col("prev_sha1").isNull() | (F.col("prev_sha1") != F.col("sha1")), 1
    ).otherwise(0)
    s2 = scan(s1.withColumn("new_run", new_run), PAGE_KEY, ["rev_id"], rev_bucket, sum_cols=["new_run"], prefix="r_")
    ordered = s2.select(*PAGE_KEY, "rev_id", "sha1", "pos", F.col("r_cum_new_run").alias("run"))
    runs = (
        ordered.where(F.col("sha1").isNotNull())
        .groupBy(*PAGE_KEY, "run", "sha1")
        .agg(F.max("pos").alias("last_pos"), F.max("rev_id").alias("last_rev_id"))
    )
    same = scan(
        runs, [*PAGE_KEY, "sha1"], ["run"], F.floor(F.col("run") / F.lit(RUN_BUCKET)),
        lag_cols=["last_rev_id", "last_pos"], prefix="k_",
    ).where(F.col("k_prev_last_rev_id").isNotNull())
    return ordered.join(same.select(*PAGE_KEY, "run", "k_prev_last_rev_id", "k_prev_last_pos"), [*PAGE_KEY, "run"]).select(
        *PAGE_KEY,
        "rev_id",
        F.col("k_prev_last_rev_id").alias("reverted_to"),
        (F.col("pos") - F.col("k_prev_last_pos") - 1).cast("int").alias("reverted"),
    )


def _base36_sha1(hex_digest: str | None) -> str | None:
    if hex_digest is None:
        return None
    n = int(hex_digest, 16)
    digits = "0123456789abcdefghijklmnopqrstuvwxyz"
    out = []
    while n:
        n, r = divmod(n, 36)
        out.append(digits[r])
    return "".join(reversed(out)).rjust(31, "0")


@F.pandas_udf(T.StringType())
def base36_from_hex(h: pd.Series) -> pd.Series:
    """A 160-bit hex digest written in base 36, left-padded to 31 digits.

    Spark's conv() works on 64-bit values only, so this small arbitrary-
    precision conversion runs in Arrow batches on the executors.
    """
    return h.map(_base36_sha1)


def sha1_hex(text: Column) -> Column:
    return F.sha1(F.encode(text, "UTF-8"))


def sha1_base36(text: Column) -> Column:
    """Checksum of a revision text as dumps write it: SHA-1 of UTF-8, base 36."""
    return base36_from_hex(sha1_hex(text))


def verify_revision_sha1(revisions: DataFrame) -> DataFrame:
    """Revisions whose stored checksum does not match their text.

    Texts are hashed before copies are dropped, so that only digests are shuffled.
    """
    hashed = distinct_revisions(revisions.select("wiki_db", "rev_id", "page_id", "sha1", sha1_hex(F.col("text")).alias("digest")))
    revs = hashed.select("wiki_db", "rev_id", "page_id", "sha1", base36_from_hex(F.col("digest")).alias("expected"))
    return revs.where(~F.col("sha1").eqNullSafe(F.col("expected")))


def approx_distinct_editors(revisions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct editors per page from mergeable HLL sketches.

    The sketch (`editors_sketch`) can be stored and unioned later with
    hll_union_agg; a page with only hidden contributors estimates 0.
    """
    sketches = revisions.groupBy(*PAGE_KEY).agg(
        F.hll_sketch_agg(editor_key(F.col("contributor")), lg_config_k).alias("editors_sketch")
    )
    return sketches.select(
        *PAGE_KEY, F.hll_sketch_estimate("editors_sketch").cast("long").alias("est_editors")
    )
