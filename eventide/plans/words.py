"""Word counts and line cleaning over text lines.

Word counting explodes lines into words and groups by word; the grouping
combines map-side, so even the most frequent word costs one partial count
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.operators.ranking import top_n
from eventide.sources.tables import read_table
from eventide.sources.text import is_clean, words, words_keep_empty


def count_words(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """(word, cnt) over the ``line`` column of ``lines``."""
    split = words_keep_empty(F.col("line")) if keep_empty else words(F.col("line"))
    return (lines.select(F.explode(split).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often every word occurs over all lines (comment and repeated lines included)."""
    return count_words(read_table(spark, base_dir, "text_lines").select("line"))


def word_count_keep_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count keeping the empty pieces a plain split produces."""
    return count_words(read_table(spark, base_dir, "text_lines").select("line"), keep_empty=True)


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines without ``#`` anywhere and not empty, unchanged."""
    lines = read_table(spark, base_dir, "text_lines")
    return lines.filter(is_clean(F.col("line"))).select("line_id", "file_name", "line_no", "line")


def clean_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count over the lines kept by ``clean_lines``."""
    lines = read_table(spark, base_dir, "text_lines").select("line")
    return count_words(lines.filter(is_clean(F.col("line"))))


def keywords(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that best tell each text file from the others.

    ``lines`` has ``file_name`` and ``line``, as ``sources.text.read_text_files``
    reads them; a carriage return at the end of a line is part of the line
    ending. A word scores its count in the file times the logarithm of all
    files over the files that hold it. Files without words give no row but
    count among all files. Equal scores (to six decimals) rank by word.
    """
    files = lines.select("file_name").distinct().count()
    text = F.regexp_replace("line", "\r$", "")
    counts = (lines.select("file_name", F.explode(words(text)).alias("word"))
                   .groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("cnt")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    scored = counts.join(spread, "word").withColumn("score", F.col("cnt") * F.log(F.lit(files) / F.col("holders")))
    return top_n(scored, ["file_name"], [F.desc(F.round("score", 6)), F.asc("word")], n).select(
        "file_name", "rnk", "word", "cnt", "score")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word occurrence in reading order, the word's count so far.

    Reading order is (line_id, position in the line). Frequent words hold a
    large share of all tokens, so the count is a balanced prefix scan over
    blocks of line_id rather than one window per word.
    """
    lines = read_table(spark, base_dir, "text_lines").select("line_id", "line")
    tokens = lines.select("line_id", F.posexplode(words(F.col("line"))).alias("pos", "word"))
    counted = scan.positions(tokens, "word", ["line_id", "pos"], out="cnt", width=1 << 16)
    return counted.select("line_id", F.col("pos").cast("int").alias("pos"), "word",
                          F.col("cnt").cast("long").alias("cnt"))


def top_words(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words, ties by word in code-point order.

    ``orderBy(...).limit(n)`` is planned as a take-ordered: every task keeps
    its own top ``n`` and only those meet, so no task sees all words. The
    rank is numbered over the at most ``n`` remaining rows.
    """
    counts = word_count(spark, base_dir)
    top = counts.orderBy(F.desc("cnt"), F.asc("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("word")))
    return top.select(rank.alias("rnk"), "word", "cnt")


_TOKENS_SQL = """
WITH l AS (SELECT line_id, list_filter(string_split(line, ' '), lambda w: w <> '') AS ws FROM text_lines),
tokens AS (SELECT line_id, unnest(generate_series(0, len(ws) - 1)) AS pos, unnest(ws) AS word FROM l)
"""

WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS cnt FROM tokens GROUP BY word"

WORD_COUNT_KEEP_EMPTY_SQL = """
WITH l AS (SELECT CASE WHEN line = '' THEN ['']
                       WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS ws FROM text_lines)
SELECT word, count(*) AS cnt FROM (SELECT unnest(ws) AS word FROM l) GROUP BY word
"""

CLEAN_LINES_SQL = """
SELECT line_id, file_name, line_no, line FROM text_lines WHERE NOT contains(line, '#') AND line <> ''
"""

CLEAN_WORD_COUNT_SQL = """
WITH l AS (SELECT list_filter(string_split(line, ' '), lambda w: w <> '') AS ws FROM text_lines
           WHERE NOT contains(line, '#') AND line <> '')
SELECT word, count(*) AS cnt FROM (SELECT unnest(ws) AS word FROM l) GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM tokens
"""

TOP_WORDS_SQL = _TOKENS_SQL + """
, c AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rnk, word, cnt
FROM c ORDER BY cnt DESC, word LIMIT 10
"""
