"""wikiframe: MediaWiki dumps and wiki tables as Spark DataFrame jobs.

The package turns wiki XML dumps and wiki page/revision tables into
analytics-ready tables: nested article records (paragraphs, links with
character offsets, categories, external links, highlights, redirects and a
page type), link and category graphs, revision history reports, and
streaming views over a change-event feed.

Every transform takes and returns a DataFrame and is built from Spark's own
column functions, so Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
