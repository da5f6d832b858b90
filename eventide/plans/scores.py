"""Score jobs: class totals, running totals, count-window means, student summaries.

Keys (class names, student names, subjects) are compared exactly: a trailing
space or another Unicode form makes another key. Resent entries are separate
rows and count again. Arrival order is ``seq``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.operators.windows import apply_count_windows, count_windows
from eventide.sources.tables import read_table


def class_score_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total score per class, with the student of the class's most recent entry."""
    scores = read_table(spark, base_dir, "class_scores")
    return scores.groupBy("class_name").agg(
        F.max_by("student", "seq").alias("student"), F.sum("score").alias("total")
    ).select("class_name", "student", "total")


def class_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every entry in arrival order, the class's total score so far.

    Classes are few and large, so a per-class window would run each class in
    one task; the balanced prefix scan splits every class into blocks of seq.
    """
    scores = read_table(spark, base_dir, "class_scores").select("seq", "class_name", "score")
    totals = scan.running(scores, "class_name", "seq", "sum", value=F.col("score"), out="_total")
    return totals.select("seq", "class_name", F.coalesce(F.col("_total"), F.lit(0)).cast("long")
                         .alias("running_total"))


def class_window_mean(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per class, the mean score of every block of ``n`` consecutive scored entries."""
    scores = read_table(spark, base_dir, "class_scores").filter(F.col("score").isNotNull())
    blocks = count_windows(scores, "class_name", "seq", n, [(F.sum("score") / F.lit(n)).alias("mean")])
    return blocks.select("class_name", "window_no", "mean")


def class_window_truncated_mean(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Per class, every block of ``n`` scored entries as an integer mean truncated toward zero."""
    scores = read_table(spark, base_dir, "class_scores").filter(F.col("score").isNotNull())
    truncated = F.expr(f"cast(sum(score) div {int(n)} as double)").alias("mean")
    blocks = count_windows(scores, "class_name", "seq", n, [truncated])
    return blocks.select("class_name", "window_no", "mean")


def truncated_block_mean(block: pd.DataFrame) -> pd.DataFrame:
    """One block of a class's entries reduced to its integer mean, truncated toward zero."""
    total, n = int(block["score"].sum()), len(block)
    quotient = abs(total) // n
    mean = float(-quotient if total < 0 else quotient)
    return pd.DataFrame({"class_name": [block["class_name"].iloc[0]],
                         "window_no": [int(block["window_no"].iloc[0])], "mean": [mean]})


def class_window_truncated_mean_process(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """``class_window_truncated_mean`` through the per-block function hook of count windows.

    Each complete block of ``n`` entries is handed to ``truncated_block_mean``
    as a pandas DataFrame, the way a caller plugs in logic that built-in
    aggregates cannot express. The built-in version is faster; this one
    checks the hook on the real tables.
    """
    scores = (read_table(spark, base_dir, "class_scores").filter(F.col("score").isNotNull())
              .select("class_name", "seq", "score"))
    return apply_count_windows(scores, "class_name", "seq", n, truncated_block_mean,
                               "class_name STRING, window_no BIGINT, mean DOUBLE")


def score_window_summary(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Per student, every block of ``n`` scores: last subject, total and mean."""
    scores = read_table(spark, base_dir, "subject_scores").filter(F.col("score").isNotNull())
    blocks = count_windows(scores, "student", "seq", n, [
        F.max_by("subject", "seq").alias("last_subject"), F.sum("score").cast("long").alias("total")])
    return blocks.select("student", "window_no", "last_subject", "total",
                         (F.col("total") / F.lit(n)).alias("mean"))


def student_score_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student: rows, rows with a score, total and mean score."""
    scores = read_table(spark, base_dir, "subject_scores")
    agg = scores.groupBy("student").agg(
        F.count(F.lit(1)).alias("records"), F.count("score").alias("scored"),
        F.sum("score").cast("long").alias("total"))
    return agg.select("student", "records", "scored", "total",
                      F.when(F.col("scored") > 0, F.col("total") / F.col("scored")).alias("mean"))


def student_latest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student, a map from subject to the latest score in that subject.

    The latest score per (student, subject) is found first, so the second
    grouping collects at most one entry per subject.
    """
    scores = read_table(spark, base_dir, "subject_scores").filter(F.col("score").isNotNull())
    latest = scores.groupBy("student", "subject").agg(F.max_by("score", "seq").alias("score"))
    entries = F.array_sort(F.collect_list(F.struct("subject", "score")))
    return latest.groupBy("student").agg(F.map_from_entries(entries).alias("latest"))


CLASS_SCORE_TOTALS_SQL = """
SELECT class_name, arg_max(student, seq) AS student, CAST(sum(score) AS BIGINT) AS total
FROM class_scores GROUP BY class_name
"""

CLASS_RUNNING_TOTAL_SQL = """
SELECT seq, class_name, CAST(coalesce(sum(score) OVER (PARTITION BY class_name ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_total
FROM class_scores
"""

CLASS_WINDOW_MEAN_SQL = """
WITH b AS (SELECT class_name, score, (row_number() OVER (PARTITION BY class_name ORDER BY seq) - 1) // 3 AS window_no
           FROM class_scores WHERE score IS NOT NULL)
SELECT class_name, window_no, sum(score) / 3.0 AS mean FROM b GROUP BY ALL HAVING count(*) = 3
"""

CLASS_WINDOW_TRUNCATED_MEAN_SQL = """
WITH b AS (SELECT class_name, score, (row_number() OVER (PARTITION BY class_name ORDER BY seq) - 1) // 2 AS window_no
           FROM class_scores WHERE score IS NOT NULL)
SELECT class_name, window_no, CAST(trunc(sum(score) / 2) AS DOUBLE) AS mean
FROM b GROUP BY ALL HAVING count(*) = 2
"""

SCORE_WINDOW_SUMMARY_SQL = """
WITH b AS (SELECT *, (row_number() OVER (PARTITION BY student ORDER BY seq) - 1) // 5 AS window_no
           FROM subject_scores WHERE score IS NOT NULL)
SELECT student, window_no, arg_max(subject, seq) AS last_subject, CAST(sum(score) AS BIGINT) AS total,
       sum(score) / 5.0 AS mean
FROM b GROUP BY student, window_no HAVING count(*) = 5
"""

STUDENT_SCORE_TOTALS_SQL = """
SELECT student, count(*) AS records, count(score) AS scored, CAST(sum(score) AS BIGINT) AS total,
       CASE WHEN count(score) > 0 THEN sum(score) / count(score) END AS mean
FROM subject_scores GROUP BY student
"""

STUDENT_LATEST_SCORES_SQL = """
WITH l AS (SELECT student, subject, arg_max(score, seq) AS score FROM subject_scores
           WHERE score IS NOT NULL GROUP BY student, subject)
SELECT student, map_from_entries(list(struct_pack(k := subject, v := score) ORDER BY subject)) AS latest
FROM l GROUP BY student
"""
