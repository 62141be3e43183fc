"""The conversion job: wiki XML dump -> article table partitioned by page type.

(sample or whole) scan -> page fields -> (type filter) -> wikitext extraction ->
classification -> write. The whole job is one narrow pipeline with no
shuffle: every task reads one input split and writes its own files.

The type filter tests the namespace *label*, not the final type, and runs
before any wikitext is parsed: ["Article"] keeps namespace-0 redirects and
disambiguation pages, and ["Redirect"] keeps nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.text import wiki_title
from ..operators.classify import with_page_type
from ..operators.extract import article_categories, parse_wikitext
from ..operators.pages import namespace_label
from ..schema import ARTICLE, ARTICLE_COLUMNS
from ..sources.dump import first_pages, page_fields, records_from_chunks, scan_pages, with_positions

FORMATS = ("parquet", "json")
ON_ERROR = ("fail", "drop")
DEFAULT_SAMPLE = 1000


def check_options(output_format: str, on_error: str = "fail") -> None:
    if output_format not in FORMATS:
        raise ValueError(f"output format must be one of {FORMATS}, not {output_format!r}")
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def filter_types(fields: DataFrame, types: Sequence[str] = (), ns: str = "ns") -> DataFrame:
    """Keep pages whose namespace label is in `types` (all pages when empty)."""
    if not types:
        return fields
    return fields.where(namespace_label(F.col(ns)).isin(list(types)))


def fail_on_rejected(fields: DataFrame) -> DataFrame:
    """Make the job fail on the first record that cannot be converted."""
    where = F.coalesce(F.col("file_name"), F.lit("?")) if "file_name" in fields.columns else F.lit("?")
    err = F.raise_error(F.concat(F.lit("unreadable page record in "), where, F.lit(": "), F.col("reason")))
    return fields.withColumn("ns", F.when(F.col("reason").isNull(), F.col("ns")).otherwise(err))


def to_articles(fields: DataFrame, lang: str | Column = "en") -> DataFrame:
    """Article records from (title, ns, text) rows; `lang` is a code or a per-row Column."""
    lang_col = lang if isinstance(lang, Column) else F.lit(lang)
    parsed = parse_wikitext(fields, "text", lang, "title")
    typed = with_page_type(parsed, ns="ns")
    extra = [c for c in fields.columns if c not in ("title", "ns", "text", "lang")]
    return typed.select(
        *extra,
        article_categories(F.col("category_links")).alias("categories"),
        "externalLinks",
        "highlights",
        F.col("ns").cast("int").alias("integerNamespace"),
        lang_col.cast("string").alias("lang"),
        "links",
        "paragraphs",
        "redirect",
        F.lit(None).cast("string").alias("timestamp"),
        "title",
        wiki_title(F.col("title")).alias("wikiTitle"),
        "type",
    )


def articles_from_records(
    records: DataFrame,
    lang: str = "en",
    types: Sequence[str] = (),
    on_error: str = "fail",
    with_rev_id: bool = False,
    observed: Observation | None = None,
) -> DataFrame:
    """Article rows (schema ARTICLE) from page records with an `xml` column.

    With `with_rev_id`, each row also carries the page's highest revision id.
    `observed` gets the number of `rejected` records once the rows are written.
    """
    fields = page_fields(records)
    if observed is not None:
        fields = fields.observe(observed, F.count("reason").alias("rejected"))
    if on_error == "fail":
        fields = fail_on_rejected(fields)
    else:
        fields = fields.where(F.col("reason").isNull())
    extra = ["rev_id"] if with_rev_id else []
    fields = filter_types(fields.select("title", "ns", "text", *extra), types)
    return to_articles(fields, lang).select(*ARTICLE_COLUMNS, *extra)


def rejected_records(records: DataFrame) -> DataFrame:
    """Page records that cannot be converted, with file_name, position in the file (from 0) and reason."""
    fields = page_fields(with_positions(records))
    return fields.where(F.col("reason").isNotNull()).select("file_name", "position", "reason", "xml")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_articles(df: DataFrame, output_path: str, output_format: str = "parquet",
                   options: dict | None = None) -> None:
    """Write the article table partitioned by type; an existing path is an error.

    Spark's commit protocol publishes the files when every task has finished, in the place where
    they stay; nothing is staged elsewhere and moved. sources.storage names the protocol for object
    stores, where even its own renames would copy. A failed job leaves no table behind.
    """
    check_options(output_format)
    fs, out = _hadoop_path(df.sparkSession, output_path)
    if fs.exists(out):
        raise FileExistsError(f"output path already exists: {output_path}")
    try:
        df.write.options(**(options or {})).format(output_format).partitionBy("type").mode("errorifexists").save(output_path)
    except Exception:
        # The aborted job has removed its files; its folder goes too, unless it holds something.
        if fs.exists(out) and not fs.listStatus(out):
            fs.delete(out, False)
        raise


def read_articles(spark: SparkSession, path: str, output_format: str = "parquet") -> DataFrame:
    """Read an article table back with its schema (type from the folder names)."""
    return spark.read.schema(ARTICLE).format(output_format).load(path).select(*ARTICLE_COLUMNS)


def convert_dump(
    spark: SparkSession,
    input_path,
    output_path: str,
    output_format: str = "parquet",
    lang: str = "en",
    types: Sequence[str] = (),
    sample: int | None = None,
    on_error: str = "fail",
    quarantine_path: str | None = None,
    storage_options: dict | None = None,
) -> None:
    """Convert dump files into the article table.

    input_path: a dump file (plain, .bz2, .gz), a folder or a glob.
    output_format: 'parquet' or 'json' (checked before anything is read).
    lang: the dump's language: markup keywords and the `lang` column.
    types: namespace labels to keep; empty keeps every page.
    sample: convert only the first `sample` page records (before the filter).
    on_error: 'fail' stops the job on an unreadable page record; 'drop'
      skips such records and, with `quarantine_path`, writes them there
      with their file, position in it and reason. The conversion counts
      them; only if there are any is the input read again to find them.
    storage_options: reader and writer options, e.g. object-store settings.
    """
    check_options(output_format, on_error)
    if sample is None:
        records = scan_pages(spark, input_path, storage_options)
    else:
        records = first_pages(spark, input_path, sample, storage_options)
    quarantine = on_error == "drop" and quarantine_path
    rejected = Observation() if quarantine else None
    articles = articles_from_records(records, lang, types, on_error, observed=rejected)
    write_articles(articles, output_path, output_format, storage_options)
    if quarantine:
        found = rejected_records(records if rejected.get.get("rejected") else records.limit(0))
        found.write.options(**(storage_options or {})).mode("errorifexists").parquet(quarantine_path)


def convert_many(spark: SparkSession, jobs: Sequence[dict], max_parallel: int = 4) -> None:
    """Run several independent conversions (for example one per wiki) concurrently.

    Each job is a dict of convert_dump keyword arguments. The jobs are
    submitted from driver threads, so Spark schedules their tasks side by
    side; no data passes through the driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = [pool.submit(convert_dump, spark, **job) for job in jobs]
        for f in futures:
            f.result()


def convert_stream(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    checkpoint: str,
    lang: str | Column = "en",
    types: Sequence[str] = (),
    files_per_trigger: int | None = None,
    with_columns: dict | None = None,
    available_now: bool = True,
):
    """Convert dump files as they arrive in `input_dir` (Structured Streaming).

    Each new file is read once: the file source records in the checkpoint
    which files are done, so a restart skips them, and the file sink commits
    each micro-batch atomically, so no page is written twice. Unreadable
    page records are skipped. `with_columns` adds columns computed from the
    raw stream (for example a wiki name taken from the folder layout) before
    `lang` is evaluated, so `lang` may be a per-row Column.
    """
    reader = spark.readStream.option("lineSep", "<page")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.text(input_dir)
    for name, col in (with_columns or {}).items():
        raw = raw.withColumn(name, col)
    records = records_from_chunks(raw)
    fields = page_fields(records).where(F.col("reason").isNull())
    if isinstance(lang, Column):
        fields = fields.withColumn("lang", lang)
    fields = filter_types(fields.select("title", "ns", "text", *(["lang"] if isinstance(lang, Column) else [])), types)
    articles = to_articles(fields, F.col("lang") if isinstance(lang, Column) else lang).select(*ARTICLE_COLUMNS)
    writer = (
        articles.writeStream.format("parquet")
        .partitionBy("type")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(output_path)
    if available_now:
        query.awaitTermination()
    return query
