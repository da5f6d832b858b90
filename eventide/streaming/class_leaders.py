"""The leader of every class by total score, published as a changelog while entries arrive."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_run_dir
from eventide.sources.tables import stream_table
from eventide.streaming.keyed import map_in_order
from eventide.streaming.runner import BatchTable, run_available_now

CHANGES = "seq BIGINT, is_add BOOLEAN, class_name STRING, student STRING, total BIGINT"
TOTALS = "students ARRAY<STRING>, totals ARRAY<BIGINT>"


def leader_changes(key: tuple, rows: pd.DataFrame, value: tuple | None) -> tuple[pd.DataFrame, tuple]:
    """Follow one class: a retraction and an addition for every entry that changes its leader or the leader's total.

    The student with the largest total leads; of equal ones, the name that comes
    first by code points. The totals of all students are kept from batch to batch.
    """
    totals = dict(zip(*value, strict=True)) if value else {}
    ranking = [(-total, student) for student, total in totals.items()]
    heapify(ranking)
    leader, changes = ranking[0] if ranking else None, []
    for seq, student, score in zip(rows["seq"].tolist(), rows["student"].tolist(), rows["score"].tolist(), strict=True):
        totals[student] = totals.get(student, 0) + score
        heappush(ranking, (-totals[student], student))
        while -ranking[0][0] != totals[ranking[0][1]]:  # an outdated total
            heappop(ranking)
        if ranking[0] != leader:
            if leader:
                changes.append((seq, False, *key, leader[1], -leader[0]))
            leader = ranking[0]
            changes.append((seq, True, *key, leader[1], -leader[0]))
    out = pd.DataFrame(changes, columns=["seq", "is_add", "class_name", "student", "total"]).astype(
        {"seq": "int64", "is_add": "bool", "total": "int64"})
    return out, (list(totals), list(totals.values()))


def class_leader_job(scores: DataFrame, folder: str) -> None:
    """Append the changes of every batch to ``<folder>/changes``; entries without student or score are left out."""
    entries = scores.where("student IS NOT NULL AND score IS NOT NULL").select("seq", "class_name", "student", "score")
    run_available_now(map_in_order(entries, "class_name", "seq", leader_changes, TOTALS, CHANGES), f"{folder}/checkpoint",
                      BatchTable(f"{folder}/changes").write)


def class_leader_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """All changes of leaders over the table ``class_scores``."""
    folder = new_run_dir(spark, "class_leader_changelog")
    class_leader_job(stream_table(spark, base_dir, "class_scores"), folder)
    return BatchTable(f"{folder}/changes").rows(spark, CHANGES)


def final_leaders(changes: DataFrame) -> DataFrame:
    """The leader of every class that the changelog ends with."""
    last = changes.where("is_add").groupBy("class_name").agg(F.max_by(F.struct("student", "total"), "seq").alias("last"))
    return last.select("class_name", "last.student", "last.total")


CLASS_LEADER_CHANGELOG_SQL = """
WITH e AS (SELECT seq, class_name, student, score FROM class_scores WHERE student IS NOT NULL AND score IS NOT NULL),
t AS (SELECT e.seq, e.class_name, s.student, sum(o.score) AS total
      FROM e JOIN (SELECT DISTINCT class_name, student FROM e) s USING (class_name)
      JOIN e o ON o.class_name = s.class_name AND o.student = s.student AND o.seq <= e.seq GROUP BY ALL),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY class_name, seq ORDER BY total DESC, student) = 1),
b AS (SELECT *, lag(student) OVER w AS old_student, lag(total) OVER w AS old_total FROM l WINDOW w AS (PARTITION BY class_name ORDER BY seq)),
c AS (SELECT * FROM b WHERE old_student IS DISTINCT FROM student OR old_total IS DISTINCT FROM total)
SELECT seq, true AS is_add, class_name, student, CAST(total AS BIGINT) AS total FROM c
UNION ALL SELECT seq, false, class_name, old_student, CAST(old_total AS BIGINT) FROM c WHERE old_student IS NOT NULL
"""
