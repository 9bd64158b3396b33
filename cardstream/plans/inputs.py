"""Shared inputs of the jobs: decoded messages, rate snapshots, the rate
timeline and the enriched transactions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cardstream.operators import rates
from cardstream.operators.decode import decode_messages
from cardstream.operators.enrich import enrich
from cardstream.session import shared_root, stored_table, use_utc
from cardstream.sources.tables import read_table, table_path


def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table, read in UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, name)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed(spark, data_dir, "txn_messages")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(messages(spark, data_dir))


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "rate_xml_fetches")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "rate_html_pages")


def parsed_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch attempt with its XML sheet parsed (well-formed flag and
    quotes), kept per version of the rate tables."""
    return spark.read.parquet(_stored(spark, data_dir, "parsed_sheets", lambda: rates.parse_xml_fetches(
        fetches(spark, data_dir))))


def parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rendered page with its rate table parsed, kept per version of
    the rate tables."""
    return spark.read.parquet(_stored(spark, data_dir, "parsed_pages", lambda: rates.parse_html_pages(
        pages(spark, data_dir))))


def snapshot_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot of every fetch attempt.

    Parsing the rate documents is the only Python step of the rate jobs, so
    the parsed sheets and pages are kept as parquet tables in the shared
    folder per version of the rate tables (one row per fetch attempt or
    page), and every job reads them.
    """
    return rates.choose_snapshots(parsed_sheets(spark, data_dir), parsed_pages(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, name: str, build) -> str:
    """Path of a table derived from the rate tables, built once per version."""
    tag = fingerprint(spark, [table_path(data_dir, "rate_xml_fetches"),
                               table_path(data_dir, "rate_html_pages")])
    return stored_table(spark, f"{shared_root(spark)}/{name}/{tag}", build)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A tag that changes whenever any of the input files changes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        files = p.getFileSystem(conf).listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    parts.append(f"rules:{rates.RULES_VERSION}")
    return hashlib.sha1("|".join(sorted(parts)).encode("utf-8")).hexdigest()[:20]


def rate_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The USD rate timeline of the folder's rate tables.

    Built once per version of the rate tables and kept as a parquet table
    in the shared folder, keyed by a fingerprint of the input files, so
    every job converting amounts reads a small finished table instead of
    parsing the rate documents again.
    """
    use_utc(spark)

    def build():
        choice = snapshot_choice(spark, data_dir)
        return rates.usd_rate_timeline(rates.usd_quote(choice, rates.snapshot_quotes(choice))).coalesce(1)
    return spark.read.parquet(_stored(spark, data_dir, "rate_timeline", build))


def enriched(spark: SparkSession, data_dir: str, keep_match: bool = False,
             keep: tuple[str, ...] = ("partition", "offset"),
             timeline: DataFrame | None = None) -> DataFrame:
    """The enriched, error-free transactions of the whole topic, with the
    ``keep`` columns of the decoded message first."""
    if timeline is None:
        timeline = rate_timeline(spark, data_dir)
    return enrich(decoded(spark, data_dir), timeline, keep=keep, keep_match=keep_match)
