"""Revision-history and page-list reports over the wiki tables.

Each report function takes a SparkSession and the tables folder. Where a
report's result can be stated in plain SQL, the statement sits beside it
(`*_SQL`, DuckDB dialect over views named like the tables); the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import assessments as A
from ..operators import history as H
from ..operators import validation as V
from ..session import work_dir
from ..sources.tables import read_table

REVISIONS_CUTOFF = "2026-06-01 00:00:00"


def _revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_revisions")


def latest_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latest_revisions(_revisions(spark, tables_dir))


LATEST_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM page_revisions)
SELECT wiki_db, page_id,
       max(rev_id) AS rev_id,
       arg_max(rev_ts, rev_id) AS rev_ts,
       arg_max_null(sha1, rev_id) AS sha1,
       arg_max(text IS NULL, rev_id) AS text_deleted,
       count(DISTINCT rev_id) AS revisions
FROM r GROUP BY wiki_db, page_id
"""


def revisions_as_of(spark: SparkSession, tables_dir: str, cutoff: str = REVISIONS_CUTOFF) -> DataFrame:
    return H.revisions_as_of(_revisions(spark, tables_dir), cutoff)


REVISIONS_AS_OF_SQL = """
SELECT wiki_db, page_id, max(rev_id) AS rev_id, arg_max(rev_ts, rev_id) AS rev_ts
FROM page_revisions
WHERE rev_ts < TIMESTAMPTZ '2026-06-01 00:00:00+00'
GROUP BY wiki_db, page_id
"""


def page_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.page_creations(_revisions(spark, tables_dir))


PAGE_CREATIONS_SQL = """
SELECT wiki_db, page_id, min(rev_id) AS rev_id,
       arg_min(rev_ts, rev_id) AS created_ts,
       arg_min_null(coalesce(contributor.user_name, contributor.ip), rev_id) AS creator,
       arg_min(coalesce(contributor.user_name IS NULL AND contributor.ip IS NOT NULL, false), rev_id)
         AS anonymous
FROM page_revisions GROUP BY wiki_db, page_id
"""


def revision_size_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.revision_size_deltas(_revisions(spark, tables_dir))


REVISION_SIZE_DELTAS_SQL = """
WITH r AS (
  SELECT DISTINCT wiki_db, rev_id, page_id, parent_id, octet_length(encode(text)) AS bytes
  FROM page_revisions
)
SELECT c.wiki_db, c.rev_id, c.page_id, c.bytes,
       CASE WHEN c.parent_id IS NULL OR c.parent_id = 0 THEN NULL ELSE c.bytes - p.bytes END AS delta
FROM r c LEFT JOIN r p ON p.wiki_db = c.wiki_db AND p.rev_id = c.parent_id
"""


def top_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_editors(_revisions(spark, tables_dir))


TOP_EDITORS_SQL = """
WITH r AS (SELECT DISTINCT * FROM page_revisions WHERE contributor.user_id IS NOT NULL),
u AS (
  SELECT wiki_db, contributor.user_id AS user_id,
         arg_max(contributor.user_name, rev_id) AS user_name,
         count(*) AS edits, count(DISTINCT page_id) AS pages
  FROM r GROUP BY wiki_db, contributor.user_id
)
SELECT wiki_db, rank::INTEGER AS rank, user_id, user_name, edits, pages FROM (
  SELECT *, row_number() OVER (PARTITION BY wiki_db ORDER BY edits DESC, user_id) AS rank FROM u
) WHERE rank <= 10
"""


def monthly_edit_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.monthly_edit_activity(_revisions(spark, tables_dir))


MONTHLY_EDIT_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM page_revisions)
SELECT wiki_db,
       date_trunc('month', rev_ts AT TIME ZONE 'UTC')::DATE AS month,
       count(*) AS edits,
       count(DISTINCT contributor.user_id) + count(DISTINCT CASE WHEN contributor.user_id IS NULL
                                                              THEN contributor.ip END) AS editors,
       count(contributor.ip) AS anon_edits,
       count(DISTINCT page_id) AS pages
FROM r GROUP BY ALL
"""


def editor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.editor_sessions(_revisions(spark, tables_dir))


EDITOR_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT wiki_db, contributor.user_id AS user_id, rev_ts, rev_id
  FROM page_revisions WHERE contributor.user_id IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(rev_ts) OVER w IS NULL
                   OR epoch(rev_ts) - epoch(lag(rev_ts) OVER w) > 3600 THEN 1 ELSE 0 END AS new_s
  FROM e WINDOW w AS (PARTITION BY wiki_db, user_id ORDER BY rev_ts, rev_id)
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY wiki_db, user_id ORDER BY rev_ts, rev_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT wiki_db, user_id, min(rev_ts) AS session_start, max(rev_ts) AS session_end, count(*) AS edits
FROM s GROUP BY wiki_db, user_id, sid
"""


def identity_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.identity_reverts(_revisions(spark, tables_dir))


# Brute force: for each revision, the highest earlier revision with the same
# checksum that has a differing (or NULL) checksum strictly between them.
IDENTITY_REVERTS_SQL = """
WITH r AS (
  SELECT DISTINCT wiki_db, page_id, rev_id, sha1 FROM page_revisions
), p AS (
  SELECT *, row_number() OVER (PARTITION BY wiki_db, page_id ORDER BY rev_id) AS pos FROM r
), c AS (
  SELECT a.wiki_db, a.page_id, a.rev_id, max(k.rev_id) AS reverted_to
  FROM p a JOIN p k ON k.wiki_db = a.wiki_db AND k.page_id = a.page_id
                    AND k.pos < a.pos AND k.sha1 = a.sha1
  WHERE a.sha1 IS NOT NULL AND EXISTS (
    SELECT 1 FROM p m WHERE m.wiki_db = a.wiki_db AND m.page_id = a.page_id
      AND m.pos > k.pos AND m.pos < a.pos AND (m.sha1 IS NULL OR m.sha1 <> a.sha1))
  GROUP BY a.wiki_db, a.page_id, a.rev_id
)
SELECT c.wiki_db, c.page_id, c.rev_id, c.reverted_to,
       (a.pos - k.pos - 1)::INTEGER AS reverted
FROM c JOIN p a ON a.wiki_db = c.wiki_db AND a.rev_id = c.rev_id
       JOIN p k ON k.wiki_db = c.wiki_db AND k.rev_id = c.reverted_to
"""


def verify_revision_sha1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.verify_revision_sha1(_revisions(spark, tables_dir))


def approx_distinct_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approx_distinct_editors(_revisions(spark, tables_dir))


def duplicate_page_records(spark: SparkSession, tables_dir: str, clean_path: str | None = None) -> DataFrame:
    """Problems of the page list; the list without repeated pages is written to clean_path (a new work folder by default)."""
    pages = read_table(spark, tables_dir, "wiki_pages")
    V.write_distinct_pages(pages, clean_path or work_dir(spark, "distinct-pages"))
    return V.duplicate_page_records(pages)


DUPLICATE_PAGE_RECORDS_SQL = """
SELECT 'repeated_page' AS kind, wiki_db, page_id, any_value(title) AS title, count(*) AS copies
FROM wiki_pages GROUP BY wiki_db, page_id HAVING count(*) > 1
UNION ALL
SELECT 'shared_title', wiki_db, min(page_id), title, count(DISTINCT page_id)
FROM wiki_pages GROUP BY wiki_db, title HAVING count(DISTINCT page_id) > 1
"""


def assessment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assessment_labels(read_table(spark, tables_dir, "page_assessments"))


ASSESSMENT_LABELS_SQL = """
WITH v AS (
  SELECT DISTINCT wiki_db, page_id, project, assessed_ts,
    CASE upper(trim(quality))
      WHEN 'LIST' THEN 'List' WHEN 'STUB' THEN 'Stub' WHEN 'START' THEN 'Start'
      WHEN 'C' THEN 'C' WHEN 'B' THEN 'B' WHEN 'GA' THEN 'GA' WHEN 'A' THEN 'A' WHEN 'FA' THEN 'FA'
    END AS q
  FROM page_assessments
), s AS (
  SELECT wiki_db, page_id, q, count(DISTINCT project) AS n,
         list_position(['List','Stub','Start','C','B','GA','A','FA'], q) AS o
  FROM v WHERE q IS NOT NULL GROUP BY wiki_db, page_id, q
), b AS (
  SELECT wiki_db, page_id, arg_max(q, n * 100 + o) AS quality FROM s GROUP BY wiki_db, page_id
), t AS (
  SELECT wiki_db, page_id, count(DISTINCT project) AS projects, max(assessed_ts) AS last_assessed
  FROM v WHERE q IS NOT NULL GROUP BY wiki_db, page_id
)
SELECT b.wiki_db, b.page_id, b.quality, t.projects, t.last_assessed FROM b JOIN t USING (wiki_db, page_id)
"""
