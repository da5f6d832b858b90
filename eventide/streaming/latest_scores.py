"""The latest score of every student in each subject, kept while scores arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.session import apply_streaming_defaults, new_run_dir, ship_code_with_tasks
from eventide.sources.tables import stream_table
from eventide.streaming.runner import BatchTable, run_available_now

PUBLISHED = "student STRING, latest MAP<STRING, INT>"


class _LatestScores(StatefulProcessor):
    """Keeps a student's subjects as map state, which Spark drops when they are left alone for too long."""

    def __init__(self, idle_ms: int | None):
        self.idle_ms = idle_ms
        self.subject, self.score = T.StructType.fromDDL("subject STRING"), T.StructType.fromDDL("seq BIGINT, score INT")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getMapState("latest", self.subject, self.score, self.idle_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = {subject: tuple(score) for (subject,), score in self.latest.iterator()}
        for batch in rows:
            for subject, seq, score in zip(batch["subject"], batch["seq"].tolist(), batch["score"].tolist(), strict=True):
                if subject not in known or seq > known[subject][0]:
                    known[subject] = (seq, score)
        for subject, score in known.items():  # all of them, as the student isn't idle
            self.latest.updateValue((subject,), score)
        yield pd.DataFrame({"student": [key[0]], "subjects": [list(known)], "scores": [[score for _, score in known.values()]]})

    def close(self) -> None:
        pass


def latest_scores_job(scores: DataFrame, folder: str, idle_seconds: int | None = None) -> None:
    """After every batch, publish the latest scores of its students to ``<folder>/published``.

    The score with the largest ``seq`` counts, whatever the order of arrival; null scores
    are left out. A student without a new score for ``idle_seconds`` of clock time is
    forgotten and starts again with the next one.
    """
    ship_code_with_tasks()
    apply_streaming_defaults(scores.sparkSession)
    latest = scores.where("score IS NOT NULL").select("student", "subject", "seq", "score").groupBy("student").transformWithStateInPandas(
        _LatestScores(idle_seconds and 1000 * idle_seconds), "student STRING, subjects ARRAY<STRING>, scores ARRAY<INT>", "Update",
        "ProcessingTime" if idle_seconds else "None")
    table = BatchTable(f"{folder}/published")
    run_available_now(latest, f"{folder}/checkpoint", lambda batch, batch_id: table.write(
        batch.select("student", F.map_from_arrays("subjects", "scores").alias("latest")), batch_id), output_mode="update", by_clock=bool(idle_seconds))


def student_latest_scores_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student of the table ``subject_scores``, a map from subject to the latest score in that subject."""
    folder = new_run_dir(spark, "student_latest_scores_stream")
    latest_scores_job(stream_table(spark, base_dir, "subject_scores"), folder)
    return BatchTable(f"{folder}/published").latest(spark, ["student"], PUBLISHED)
