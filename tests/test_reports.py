"""Reports checked against their SQL statements (DuckDB) on the test tables."""

import datetime
import os

import duckdb
import pytest

from wikiframe.plans import change_reports as R
from wikiframe.plans import history_reports as H
from wikiframe.plans import page_reports as P

TABLES = ["site_wikis", "wiki_pages", "page_revisions", "raw_page_xml", "recent_changes", "page_assessments",
          "mention_queries"]

CASES = [
    (P.namespace_labels, P.NAMESPACE_LABEL_SQL),
    (P.wiki_titles, P.WIKI_TITLE_SQL),
    (H.latest_revisions, H.LATEST_REVISIONS_SQL),
    (H.revisions_as_of, H.REVISIONS_AS_OF_SQL),
    (H.page_creations, H.PAGE_CREATIONS_SQL),
    (H.revision_size_deltas, H.REVISION_SIZE_DELTAS_SQL),
    (H.top_editors, H.TOP_EDITORS_SQL),
    (H.monthly_edit_activity, H.MONTHLY_EDIT_ACTIVITY_SQL),
    (H.editor_sessions, H.EDITOR_SESSIONS_SQL),
    (H.identity_reverts, H.IDENTITY_REVERTS_SQL),
    (H.duplicate_page_records, H.DUPLICATE_PAGE_RECORDS_SQL),
    (H.assessment_labels, H.ASSESSMENT_LABELS_SQL),
    (R.recent_activity_by_wiki, R.RECENT_ACTIVITY_BY_WIKI_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder_name, report, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), folder_name)
    df = report(spark, folder)
    got = sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())
    rel = duck(folder).sql(sql)
    exp = sorted(repr(tuple(norm(x) for x in r)) for r in rel.fetchall())
    assert df.columns == rel.columns
    assert got == exp
