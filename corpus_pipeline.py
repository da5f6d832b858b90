"""From raw documents to packed training sequences.

Every stage reads what the one before it kept, and its result is stored before
the next begins, so that a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import find_benchmark_items
from eventide.llm.lines import remove_repeated_lines
from eventide.llm.near_copies import find_near_copies
from eventide.llm.packing import pack_documents
from eventide.llm.toxicity import fit_toxicity, score_toxicity
from eventide.session import new_run_dir, table_path

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learnt from the table ``labels``."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line nearly equals; those left without a word by that go."""
    cleaned = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("kept").rlike(r"[^ \t\n\x0B\f\r]"))
    columns = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(columns[c].alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-copies, linked from a similarity of 0.8."""
    return docs.join(find_near_copies(docs, similarity=0.8).where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    leaks = find_benchmark_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the remaining documents in full training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir`` and return the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
