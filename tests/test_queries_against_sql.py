"""Every job against a DuckDB statement of its result, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from eventide.plans import hot_items, purchases, scores, sensors, traffic, words
from eventide.streaming import hot_windows, jobs, silences

from .oracle import assert_same, duck

BATCH = [
    (hot_items.hot_items_top5, hot_items.HOT_ITEMS_TOP5_SQL),
    (hot_items.hot_items_report, hot_items.HOT_ITEMS_REPORT_SQL),
    (hot_items.hot_items_daily_top5, hot_items.HOT_ITEMS_DAILY_TOP5_SQL),
    (hot_items.item_window_counts, hot_items.ITEM_WINDOW_COUNTS_SQL),
    (hot_items.hot_categories_top5, hot_items.HOT_CATEGORIES_TOP5_SQL),
    (hot_items.category_hot_items_daily, hot_items.CATEGORY_HOT_ITEMS_DAILY_SQL),
    (scores.class_score_totals, scores.CLASS_SCORE_TOTALS_SQL),
    (scores.score_window_summary, scores.SCORE_WINDOW_SUMMARY_SQL),
    (scores.class_window_mean, scores.CLASS_WINDOW_MEAN_SQL),
    (scores.class_window_truncated_mean, scores.CLASS_WINDOW_TRUNCATED_MEAN_SQL),
    (scores.class_window_truncated_mean_process, scores.CLASS_WINDOW_TRUNCATED_MEAN_SQL),
    (scores.class_running_total, scores.CLASS_RUNNING_TOTAL_SQL),
    (scores.student_score_totals, scores.STUDENT_SCORE_TOTALS_SQL),
    (scores.student_latest_scores, scores.STUDENT_LATEST_SCORES_SQL),
    (sensors.parse_sensor_lines, sensors.PARSE_SENSOR_LINES_SQL),
    (sensors.sensor_csv_table, sensors.SENSOR_CSV_TABLE_SQL),
    (sensors.sensor_temp_upsert, sensors.SENSOR_TEMP_UPSERT_SQL),
    (sensors.sensor_count_changelog, sensors.SENSOR_COUNT_CHANGELOG_SQL),
    (sensors.running_min_reading, sensors.RUNNING_MIN_READING_SQL),
    (sensors.running_min_changelog, sensors.RUNNING_MIN_CHANGELOG_SQL),
    (sensors.sensor_previous_value, sensors.SENSOR_PREVIOUS_VALUE_SQL),
    (sensors.sensor_recent_history, sensors.SENSOR_RECENT_HISTORY_SQL),
    (sensors.count_window_min_reading, sensors.COUNT_WINDOW_MIN_READING_SQL),
    (sensors.count_window_reduce_reading, sensors.COUNT_WINDOW_MIN_READING_SQL),
    (sensors.tumbling_min_reading, sensors.TUMBLING_MIN_READING_SQL),
    (sensors.session_min_reading, sensors.SESSION_MIN_READING_SQL),
    (sensors.sliding_arrival_min, sensors.SLIDING_ARRIVAL_MIN_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_keep_empty, words.WORD_COUNT_KEEP_EMPTY_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.clean_lines, words.CLEAN_LINES_SQL),
    (words.clean_word_count, words.CLEAN_WORD_COUNT_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (purchases.item_conversion, purchases.ITEM_CONVERSION_SQL),
    (purchases.bought_together, purchases.BOUGHT_TOGETHER_SQL),
    (traffic.hourly_page_views, traffic.HOURLY_PAGE_VIEWS_SQL),
    (traffic.unique_visitors_hourly, traffic.UNIQUE_VISITORS_HOURLY_SQL),
    (traffic.unique_visitors_bitmap, traffic.UNIQUE_VISITORS_BITMAP_SQL),
    (traffic.user_sessions, traffic.USER_SESSIONS_SQL),
]

# Continuous jobs: their final result equals the batch statement.
STREAMS = [
    (jobs.sensor_lines_stream_ingest, sensors.PARSE_SENSOR_LINES_SQL),
    (jobs.kafka_sensor_ingest, sensors.KAFKA_SENSOR_INGEST_SQL),
    (jobs.running_min_stream, sensors.RUNNING_MIN_READING_SQL),
    (jobs.previous_value_stream, sensors.SENSOR_PREVIOUS_VALUE_SQL),
    (jobs.count_window_stream, sensors.COUNT_WINDOW_MIN_READING_SQL),
    (jobs.recent_history_stream, sensors.SENSOR_RECENT_HISTORY_SQL),
    (silences.silent_sensor_alerts, silences.SILENT_SENSOR_ALERTS_SQL),
    (hot_windows.hot_items_stream, hot_items.HOT_ITEMS_TOP5_SQL),
    (hot_windows.hot_items_late_side_output, hot_windows.HOT_ITEMS_LATE_SIDE_OUTPUT_SQL),
    (jobs.score_window_stream, scores.SCORE_WINDOW_SUMMARY_SQL),
    (jobs.running_word_count_stream, words.WORD_COUNT_SQL),
    (jobs.sensor_count_index, jobs.SENSOR_COUNT_INDEX_SQL),
    (jobs.sensor_temp_upsert_stream, sensors.SENSOR_TEMP_UPSERT_SQL),
    (jobs.unique_visitors_bitmap_stream, traffic.UNIQUE_VISITORS_BITMAP_SQL),
]


def _id(case) -> str:
    return case[0].__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", BATCH, ids=_id)
def test_batch_job_matches_sql(spark, data_dir, scale, case):
    job, sql = case
    base = os.path.join(data_dir, scale)
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("case", STREAMS, ids=_id)
def test_stream_job_final_result_matches_sql(spark, data_dir, case):
    job, sql = case
    base = os.path.join(data_dir, "odd")
    assert_same(job(spark, base), duck(base), sql)
