"""Every job that plain SQL can state, compared with that SQL run on DuckDB over the same tables."""

import pytest

from cairn.plans import activity, contacts, links, records, statuses, topic_moves, words
from cairn.streaming import jobs as streams
from oracle import assert_same, data_dir

TABLES = ["visits", "profiles", "page_links", "callsign_lines", "contacts", "people_lines", "animal_files",
          "user_cells", "status_lines", "staff", "score_lines"]

CASES = {
    "off_topic_visits": (activity.off_topic_visits, activity.OFF_TOPIC_VISITS_SQL),
    "off_topic_by_window": (activity.off_topic_by_window, activity.OFF_TOPIC_BY_WINDOW_SQL),
    "off_topic_by_day": (activity.off_topic_by_day, activity.OFF_TOPIC_BY_DAY_SQL),
    "off_topic_by_arrival_batch": (activity.off_topic_by_arrival_batch, activity.OFF_TOPIC_BY_ARRIVAL_BATCH_SQL),
    "off_topic_pairs": (activity.off_topic_pairs, activity.OFF_TOPIC_PAIRS_SQL),
    "off_topic_by_user": (activity.off_topic_by_user, activity.OFF_TOPIC_BY_USER_SQL),
    "off_topic_by_topic": (activity.off_topic_by_topic, activity.OFF_TOPIC_BY_TOPIC_SQL),
    "topic_visit_totals": (activity.topic_visit_totals, activity.TOPIC_VISIT_TOTALS_SQL),
    "daily_mean_states": (activity.daily_mean_states, activity.DAILY_MEAN_STATES_SQL),
    "stored_profile_report": (activity.stored_profile_report, activity.STORED_PROFILE_REPORT_SQL),
    "visit_sessions": (activity.visit_sessions, activity.VISIT_SESSIONS_SQL),
    "topic_moves": (topic_moves.topic_moves, topic_moves.TOPIC_MOVES_SQL),
    "visits_dedup": (activity.visits_dedup, activity.VISITS_DEDUP_SQL),
    "visit_subscription_flags": (activity.visit_subscription_flags, activity.VISIT_SUBSCRIPTION_FLAGS_SQL),
    "subscribers_per_topic": (activity.subscribers_per_topic, activity.SUBSCRIBERS_PER_TOPIC_SQL),
    "mean_state": (activity.mean_state_by_topic, activity.MEAN_STATE_BY_TOPIC_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "word_count_drop_empty": (words.word_count_drop_empty, words.WORD_COUNT_DROP_EMPTY_SQL),
    "status_user_activity": (statuses.status_user_activity, statuses.STATUS_USER_ACTIVITY_SQL),
    "hashtag_counts": (statuses.hashtag_counts, statuses.HASHTAG_COUNTS_SQL),
    "status_word_count": (statuses.status_word_count, statuses.STATUS_WORD_COUNT_SQL),
    "lookup_totals": (contacts.lookup_totals, contacts.LOOKUP_TOTALS_SQL),
    "join_range_lookup": (contacts.join_range_lookup, contacts.JOIN_RANGE_LOOKUP_SQL),
    "range_lookup_totals": (contacts.range_lookup_totals, contacts.RANGE_LOOKUP_TOTALS_SQL),
    "timestamped_json_export": (contacts.timestamped_json_export, contacts.TIMESTAMPED_JSON_EXPORT_SQL),
    "mean_value": (contacts.mean_value, contacts.MEAN_VALUE_SQL),
    "page_rank": (links.page_rank_ten_rounds, links.PAGE_RANK_SQL),
    "page_rank_keep_all": (links.page_rank_keep_all, links.PAGE_RANK_KEEP_ALL_SQL),
    "host_rank": (links.host_rank, links.HOST_RANK_SQL),
    "links_per_host": (links.links_per_host, links.LINKS_PER_HOST_SQL),
    "scan_key_value_text": (records.scan_key_value_text, records.SCAN_KEY_VALUE_TEXT_SQL),
    "score_mean_by_name": (records.score_mean_by_name, records.SCORE_MEAN_BY_NAME_SQL),
    "cell_latest_values": (records.cell_latest_values, records.CELL_LATEST_VALUES_SQL),
    "staff_mean_salary_by_dept": (records.staff_mean_salary_by_dept, records.STAFF_MEAN_SALARY_BY_DEPT_SQL),
    "visit_ingest_stream": (streams.visit_ingest_stream, activity.VISITS_DEDUP_SQL),
    "off_topic_stream": (streams.off_topic_stream, activity.OFF_TOPIC_STREAM_SQL),
    "off_topic_first_seen_stream": (streams.off_topic_first_seen_stream, activity.OFF_TOPIC_FIRST_SEEN_SQL),
    "visits_per_topic_stream": (streams.visits_per_topic_stream, activity.VISITS_PER_TOPIC_WINDOW_SQL),
    "word_count_stream": (streams.word_count_stream, words.WORD_COUNT_SQL),
    "lookup_totals_stream": (streams.lookup_totals_stream, contacts.LOOKUP_TOTALS_SQL),
    "scan_lookup_table": (contacts.scan_lookup_table, contacts.SCAN_LOOKUP_TABLE_SQL),
    "page_groups": (links.page_groups, links.PAGE_GROUPS_SQL),
    "mistyped_sign_lookup": (contacts.mistyped_sign_lookup, contacts.MISTYPED_SIGN_LOOKUP_SQL),
    "adjacency": (links.adjacency, links.ADJACENCY_SQL),
    "rank_contributions": (links.rank_contributions, links.RANK_CONTRIBUTIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(fn(spark, folder), sql, folder, TABLES)


@pytest.mark.parametrize("name", ["off_topic_by_window", "off_topic_visits", "page_rank", "lookup_totals",
                                  "word_count", "visits_per_topic_stream", "topic_moves"])
def test_matches_sql_sf001(spark, name):
    fn, sql = CASES[name]
    folder = data_dir("sf0.01")
    assert_same(fn(spark, folder), sql, folder, TABLES)
