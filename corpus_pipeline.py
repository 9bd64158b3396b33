"""From raw documents to training sequences, in five stages.

Each stage reads what the one before kept, as a stored table, and hands on
documents with the same columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import decontaminate, line_dedup, packing, quality, simhash
from cardstream.llm.frames import Scratch, free_name
from cardstream.llm.queries import vocabulary
from cardstream.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    judged = quality.judge(docs)
    return judged.filter(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without
    any text go."""
    text = line_dedup.dedupe_lines(docs).select(*docs.columns).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest
    id, null ids last.  Of rows that share this id, one stays."""
    row, place = free_name(docs, "row_number"), free_name(docs, "place")
    with Scratch(spark) as scratch:
        rows = scratch.numbered(docs, row)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    first = simhash.near_duplicates(rows.withColumn(place, order), place).filter("doc_id = component_id")
    return rows.join(first.select(F.col("doc_id.row").alias(row)), row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.benchmark_leaks("text", read_table(spark, sf_dir, "benchmark"))
    return docs.filter(F.size(leaks) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens."""
    return packing.pack(docs, vocabulary(), keep_ids=False)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    with Scratch(spark) as scratch:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.result(STAGES[-1][1](spark, docs, sf_dir))
