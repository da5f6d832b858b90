"""Finding benchmark items inside documents, with DataFrame functions only.

A test item is short and a document may be very long, so their similarity says
nothing, but the part of the item that the document contains does. Each item
keeps its smallest shingle hashes, as many as its size class asks for. The share
of them that a document has estimates that part, whatever the document's
length. Likely pairs are confirmed on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_run_dir, table_path

SHINGLE = 5
# Size classes of items: shingles up to, hashes kept. A larger class keeps more, as it has more neighbours to tell apart.
SIZE_CLASSES = ((16, 16), (64, 24), (256, 32), (None, 48))


def shingle_hashes(text: str) -> Column:
    """Hashes of all runs of five words in a text column, in text order; none for shorter texts."""
    words = F.filter(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        firsts = F.slice(w, 1, F.greatest(F.size(w) - SHINGLE + 1, F.lit(0)))
        return F.transform(firsts, lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, SHINGLE))))

    # As the one element of an array, the words are split once per text and not once per shingle.
    return F.coalesce(F.get(F.transform(F.array(words), hashes), F.lit(0)), F.array().cast("array<bigint>"))


def find_benchmark_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of whose five-word shingles it has at least the part ``containment``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. Letter case doesn't count. Items of fewer than five words
    are too short to tell and match nothing, as do null and empty texts and rows
    without an id. Rows that repeat an id count each by its own text, and the best
    match is returned.

    Returns ``doc_id``, ``item_id`` and ``contained``, the part found.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "benchmark-items")
    # Stored, so that Spark knows the size and broadcasts the items only if they are few.
    (items.where("item_id IS NOT NULL").select("item_id", F.array_distinct(shingle_hashes("text")).alias("shingles"))
     .where("size(shingles) > 0").write.parquet(f"{folder}/items"))
    full = spark.read.parquet(f"{folder}/items")
    size = F.size("shingles")
    kept = F.lit(SIZE_CLASSES[-1][1])
    for most, values in reversed(SIZE_CLASSES[:-1]):
        kept = F.when(size <= most, F.lit(values)).otherwise(kept)
    n = F.least(kept, size)
    # Of n hashes, a document with the wanted part has this many but for chances of one in a hundred thousand.
    least = F.greatest(F.lit(1), F.floor(containment * n - F.when(size > kept, 4.3 * F.sqrt(containment * (1 - containment) * n)).otherwise(0) - 1e-9))
    (full.select("item_id", least.alias("least"), F.explode(F.slice(F.array_sort("shingles"), 1, n)).alias("value"))
     .write.parquet(f"{folder}/sketches"))
    sketches = spark.read.parquet(f"{folder}/sketches")
    highest = sketches.agg(F.max("value")).first()[0]
    if highest is None:
        return docs.join(items.select("item_id"), F.lit(False)).select("doc_id", "item_id", F.lit(0.0).alias("contained"))

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    likely = (texts.select("doc_id", F.explode(F.array_distinct(F.filter(shingle_hashes("text"), lambda h: h <= highest))).alias("value"))
              .join(sketches, "value").groupBy("doc_id", "item_id").agg(F.count_distinct("value").alias("hits"), F.first("least").alias("least"))
              .where("hits >= least").select("doc_id", "item_id"))
    shared = F.size(F.array_intersect("shingles", "own")) / F.size("shingles")
    wanted = likely.groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids"))
    return (texts.join(wanted, "doc_id").select("doc_id", shingle_hashes("text").alias("own"), F.explode("item_ids").alias("item_id"))
            .join(full, "item_id").select("doc_id", "item_id", shared.alias("contained")).where(F.col("contained") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max("contained").alias("contained")))


def benchmark_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of table ``documents`` that holds an item of ``benchmark``, with the item."""
    return find_benchmark_items(*(spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "benchmark")))
