"""Every packaged job compared with its DuckDB reference SQL, as multisets of rows,
on the sf0.01 tables and on the small tables with nulls, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import diff
from moodflow.plans import expected_sql as e
from moodflow.plans import runs

CASES = {
    "sentiment_counts_by_channel_day": (runs.sentiment_counts_by_channel_day, e.DAILY_CHANNEL_LABEL_COUNTS),
    "hourly_subject_sentiment": (runs.hourly_subject_sentiment, e.HOURLY_SUBJECT_LABEL_COUNTS),
    "hourly_subject_sentiment_stream": (runs.hourly_subject_sentiment_stream, e.HOURLY_SUBJECT_LABEL_COUNTS),
    "negative_surge_alerts_stream": (runs.negative_surge_alerts_stream, e.NEGATIVE_SURGES),
    "term_hit_counts": (runs.term_hit_counts, e.DEFAULT_TERM_HITS),
    "most_negative_channels": (runs.most_negative_channels, e.MOST_NEGATIVE_FORUM_CHANNELS),
    "label_changes_after_edit": (runs.label_changes_after_edit, e.LABEL_CHANGES_AFTER_EDIT),
    "subject_negative_trend": (runs.subject_negative_trend, e.SUBJECT_NEGATIVE_TREND),
    "lexicon_coverage_by_lang": (runs.lexicon_coverage_by_lang, e.LEXICON_COVERAGE_BY_LANG),
    "weekly_channel_sentiment_shift": (runs.weekly_channel_sentiment_shift, e.WEEKLY_CHANNEL_SENTIMENT_SHIFT),
    "label_counts_by_source_day": (runs.label_counts_by_source_day, e.DAILY_SOURCE_LABEL_COUNTS),
    "filter_subject": (runs.filter_subject, e.SUBJECT_MESSAGES),
    "latest_channel_posts": (runs.latest_channel_posts, e.NEWEST_CHANNEL_POSTS),
    "search_posts": (runs.search_posts, e.KEYWORD_SEARCH_POSTS),
    "page_posts": (runs.page_posts, e.NEWEST_PAGE_POSTS),
    "merge_feeds": (runs.merge_feeds, e.MERGED_SELECTIONS),
    "flatten_page_responses": (runs.flatten_page_responses, e.PAGE_POSTS_FLAT),
    "score_page_responses": (runs.score_page_responses, e.PAGE_POST_SCORES),
    "publish_page_responses": (runs.publish_page_responses, e.PAGE_POST_MESSAGES),
    "encode_messages_by_feed": (runs.encode_messages_by_feed, e.POST_MESSAGES_BY_FEED),
    "parse_review_lines": (runs.parse_review_lines, e.PARSED_REVIEW_LINES),
    "quarantine_review_lines": (runs.quarantine_review_lines, e.QUARANTINED_REVIEW_LINES),
    "score_review_lines": (runs.score_review_lines, e.REVIEW_LINE_SCORES),
    "score_text_batches": (runs.score_text_batches, e.BATCH_PREDICTIONS),
    "upsert_post_versions": (runs.upsert_post_versions, e.CURRENT_POST_VERSIONS),
    "score_latest_posts": (runs.score_latest_posts, e.CURRENT_POST_SCORES),
    "score_messages_once": (runs.score_messages_once, e.SUBJECT_SCORES_ONCE),
    "lexicon_word_lists": (runs.lexicon_word_lists, e.LEXICON_WORD_LISTS),
    "read_message_log_validated": (runs.read_message_log_validated, e.VALIDATED_LOG),
    "batch_score_messages": (runs.batch_score_messages, e.SUBJECT_SCORES),
    "batch_score_messages_incremental": (runs.batch_score_messages_incremental, e.SUBJECT_SCORES),
    "stream_score_messages": (runs.stream_score_messages, e.SUBJECT_SCORES),
    "stream_score_to_sql_table": (runs.stream_score_to_sql_table, e.SUBJECT_SCORES),
    "write_scores_sql_table": (runs.write_scores_sql_table, e.SUBJECT_SCORES),
    "save_scores_sorted": (runs.save_scores_sorted, e.SUBJECT_SCORES_BY_ID),
    "poll_and_publish": (runs.poll_and_publish, e.PUBLISHED_SELECTIONS),
    "feeds_to_scores": (runs.feeds_to_scores, e.SCORED_SELECTIONS),
    "export_reviews_jsonl": (runs.export_reviews_jsonl, e.SAMPLE_RECORDS),
    "read_sample_jsonl": (runs.read_sample_jsonl, e.SAMPLE_RECORDS),
    "stream_publish_posts": (runs.stream_publish_posts, e.POST_MESSAGES),
    "stream_upsert_post_versions": (runs.stream_upsert_post_versions, e.CURRENT_POST_VERSIONS),
    "stream_parse_review_lines": (runs.stream_parse_review_lines, e.PARSED_REVIEW_LINES),
    "clean_text": (runs.clean_text, e.POST_CLEAN_TEXT),
    "lexicon_counts": (runs.lexicon_counts, e.POST_TERM_COUNTS),
    "label_posts": (runs.label_posts, e.POST_LABELS),
    "score_posts": (runs.score_posts, e.POST_SCORES),
    "auto_scorer_posts": (runs.auto_scorer_posts, e.POST_SCORES),
    "custom_lexicon_label": (runs.custom_lexicon_label, e.CARE_LEXICON_LABELS),
    "decode_payloads": (runs.decode_payloads, e.LENIENT_PAYLOAD_TEXT),
    "quarantine_invalid_payloads": (runs.quarantine_invalid_payloads, e.INVALID_PAYLOADS),
    "encode_posts": (runs.encode_posts, e.POST_MESSAGES),
    "feeds_to_sql_stream": (runs.feeds_to_sql_stream, e.FEED_POST_TABLE_ROWS),
    "keyword_search_index": (runs.keyword_search_index, e.KEYWORD_MATCHES),
    "evaluate_word_lists": (runs.evaluate_word_lists, e.WORD_LIST_AGREEMENT),
    "suggest_lexicon_terms": (runs.suggest_lexicon_terms, e.SUGGESTED_TERMS),
    "toy_mention_sentiment": (runs.toy_mention_sentiment, e.TOY_MENTIONS),
    "sql_sentiment_functions": (runs.sql_sentiment_functions, e.POST_SQL_FUNCTION_RESULTS),
}


def _folders(root):
    out = [("sf0.01", f"{root}/sf0.01")]
    odd = os.path.join(os.path.dirname(root), "odd")
    if os.path.isdir(f"{root}/odd"):
        odd = f"{root}/odd"
    if os.path.isdir(odd):
        out.append(("odd", odd))
    return out


def pytest_generate_tests(metafunc):
    if "case" in metafunc.fixturenames:
        root = os.environ.get("TEST_DATA_DIR", "").rstrip("/")
        params, ids = [], []
        for label, folder in _folders(root):
            for name in CASES:
                params.append((name, folder))
                ids.append(f"{label}-{name}")
        metafunc.parametrize("case", params, ids=ids)


def test_job_matches_reference_sql(spark, case):
    name, folder = case
    job, sql = CASES[name]
    problem = diff(job(spark, folder), folder, sql)
    assert problem is None, f"{name}: {problem}"


def test_strict_decoding_fails_on_malformed_bodies(spark, sf001):
    # The sf0.01 log holds malformed bodies in the default subject.
    with pytest.raises(Exception, match="INVALID_UTF8"):
        runs.decode_payloads_strict(spark, sf001).count()


def test_strict_stream_stops_on_malformed_body(spark, sf001):
    with pytest.raises(Exception, match="INVALID_UTF8"):
        runs.stream_score_messages_strict(spark, sf001)


def test_day_and_hour_buckets_ignore_the_session_time_zone(spark, sf001):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for name in ("sentiment_counts_by_channel_day", "hourly_subject_sentiment", "parse_review_lines"):
            job, sql = CASES[name]
            assert diff(job(spark, sf001), sf001, sql) is None, name
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
