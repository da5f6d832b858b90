"""Matching URLs with host and path rules by a sorted sweep.

With its labels reversed (``com.example.www.``), a host starts with the keys of all
its parent domains, so a rule covers an interval of sorted hosts, and intervals
nest. URLs and rules are sorted together, and a sweep keeps a stack of the
rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_code_with_tasks, table_path

# Host, path and verdict of the rules that the report applies.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
SPLIT_SAMPLE = 20_000  # URLs from which the ranges are chosen


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL, or ``default``.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` and ``verdict``. A rule
    fits its host and all subdomains, if the URL's path starts with the rule's; of
    equally long rules the alphabetically last verdict counts. The host is what
    stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z; the
    path reaches to ``?`` or ``#``. A null URL and one without ``://`` have neither, and no
    rule fits. Rules with a null part are ignored.

    Returns per row ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null) and ``verdict``.
    """
    ship_code_with_tasks()
    lower = lambda c: F.translate(c, ascii_uppercase, ascii_lowercase)
    reverse = lambda c: F.concat(F.array_join(F.reverse(F.split(c, r"\.")), "."), F.lit("."))
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    urls = (pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
            .select("page_id", lower(F.regexp_extract("rest", r"^[^/?#]*", 0)).alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
            # The path and the id after the host let a range end inside a frequent host.
            .withColumn("place", F.concat(reverse(F.col("host")), F.lit("\0"), "path", F.lit("\0"), F.hex(F.xxhash64("page_id"))))
            .withColumn("verdict", F.lit(None).cast("string")))
    share = min(1.0, SPLIT_SAMPLE / max(pages.count(), 1))
    places = sorted(r.place for r in urls.select("place").sample(share, seed=1).collect())  # about SPLIT_SAMPLE at any size
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = sorted({places[len(places) * i // ranges] for i in range(1, ranges)}) if places else []

    def deal_urls(batches):
        for batch in batches:
            slots = [bisect_right(splits, p) for p in batch.column("place").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slots, pa.int32())], [*batch.schema.names, "slot"])

    def deal_rules(batches):
        """A rule goes to every range that its interval touches."""
        for batch in batches:
            rows = [(i, slot) for i, key in enumerate(batch.column("place").to_pylist())
                    for slot in range(bisect_right(splits, key), bisect_left(splits, key + "\U0010ffff") + 1)]
            taken = batch.take(pa.array([i for i, _ in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array([s for _, s in rows], pa.int32())], [*taken.schema.names, "slot"])

    columns = "page_id long, host string, path string, place string, verdict string, slot int"
    starts = (rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
              .select(F.lit(None).cast("long").alias("page_id"), lower("host").alias("host"), "path", "verdict")
              .select("page_id", "host", "path", reverse(F.col("host")).alias("place"), "verdict"))
    together = (urls.select("page_id", "host", "path", "place", "verdict").mapInArrow(deal_urls, columns)
                .unionByName(starts.mapInArrow(deal_rules, columns)).repartition("slot").sortWithinPartitions("slot", "place"))

    def sweep(batches):
        slot, stack = None, []
        for batch in batches:
            out = []
            for page, host, path, place, verdict, where in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if where != slot:
                    slot, stack = where, []
                while stack and not place.startswith(stack[-1][0]):
                    stack.pop()
                if verdict is not None:
                    stack.append((place, path, host + path, verdict))
                    continue
                fits = [(len(rule), end, rule) for _, start, rule, end in stack if path.startswith(start)]
                _, end, rule = max(fits, default=(0, default, None))
                out.append((page, host, path, rule, end))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), *[pa.string()] * 4), strict=True)],
                                                 ["page_id", "host", "path", "rule", "verdict"])

    return together.mapInArrow(sweep, "page_id long, host string, path string, rule string, verdict string")


def url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the standard rules on every URL of table ``pages``."""
    return judge_urls(spark.read.parquet(table_path(base_dir, "pages")), spark.createDataFrame(RULES, "host string, path string, verdict string"))
