"""Plain text: reading files as lines and splitting lines into words.

Words are the pieces of a line between single U+0020 spaces. Tabs, no-break
and ideographic spaces and a trailing carriage return are ordinary
characters, and words compare exactly (case, punctuation and Unicode form
matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " "


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain lines of text files: one row per line, with its source file.

    Lines are split at ``\\n`` only, so a line of a ``\\r\\n`` file keeps its
    ``\\r``. Where a file is stored in parts, in a folder ``file_name=<name>``,
    all its lines carry that name.
    """
    reader = spark.read.option("lineSep", "\n")
    if "file_name" in reader.text(path).columns:
        # Declared, as a name such as 007 would otherwise be read as a number.
        return reader.schema("value STRING, file_name STRING").text(path).select("file_name", F.col("value").alias("line"))
    return reader.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def words(line: Column) -> Column:
    """ARRAY of the non-empty pieces of ``line`` between U+0020 spaces."""
    return F.filter(F.split(line, SPACE, -1), lambda w: w != "")


def words_keep_empty(line: Column) -> Column:
    """ARRAY of the pieces a plain split yields, empty pieces included.

    An empty line gives one empty piece; a line of only spaces gives none;
    otherwise trailing spaces are removed and the rest is split at every
    space, keeping empty pieces at the start and between repeated spaces.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, SPACE, -1)))


def is_clean(line: Column) -> Column:
    """True for lines that are neither comments (``#`` anywhere) nor empty."""
    return ~line.contains("#") & (line != "")


def stream_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Arriving text files as a stream of lines, like ``read_text_files``.

    The file source records which files it has read in the query
    checkpoint, so a restarted job reads each file exactly once.
    """
    return (spark.readStream.option("lineSep", "\n").text(path)
                 .select(F.input_file_name().alias("file_name"), F.col("value").alias("line")))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket as a stream of ``line`` rows.

    Spark's socket source keeps no replayable offsets: lines received before
    a failure are not read again. It suits interactive runs; production jobs
    read files or a message topic instead.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
                 .select(F.col("value").alias("line")))
