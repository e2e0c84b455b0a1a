"""Caption jobs compared row for row with their reference SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from reelspark.plans import captions as C
from reelspark.plans import dialogue as D
from reelspark.plans import reference_sql as Q
from reelspark.streaming import captions as S

PAIRS = [
    (C.combine_globally, Q.CAPTION_TEXT_VOLUME),
    (C.combine_per_key, Q.SPEAKER_TEXT_VOLUME),
    (C.combine_values, Q.EPISODE_DURATION_TOTALS),
    (C.count_rows, Q.CAPTION_COUNTS_BY_MODE),
    (C.distinct_rows, Q.DISTINCT_CAPTIONS),
    (C.group_by_key, Q.EPISODE_TEXTS),
    (C.group_into_batches, Q.SPEAKER_BATCHES),
    (C.latest, Q.SPEAKER_LATEST_LINE),
    (C.max_duration_per_episode, Q.EPISODE_MAX_DURATION),
    (C.mean_duration_per_speaker, Q.SPEAKER_MEAN_DURATION),
    (C.first_and_shortest_per_episode, Q.EPISODE_FIRST_AND_SHORTEST),
    (C.total_duration_per_show, Q.SHOW_TOTAL_DURATION),
    (C.top, Q.EPISODE_TOP3_DURATION),
    (C.top_global, Q.TOP10_DURATION),
    (C.total_duration, Q.TOTAL_DURATION),
    (C.max_duration, Q.MAX_DURATION),
    (C.keys, Q.SPEAKER_KEYS),
    (C.top_words, Q.TOP20_WORDS),
    (C.episode_top_words, Q.EPISODE_TOP5_WORDS),
    (C.show_top_words, Q.SHOW_TOP10_WORDS),
    (C.first_token_counts, Q.FIRST_TOKEN_COUNTS),
    (C.speaker_word_counts, Q.SPEAKER_WORD_COUNTS),
    (C.co_group_by_key, Q.EPISODE_LINES_AND_FILES),
    (C.regex_all_groups, Q.SPEAKER_LABEL_GROUPS),
    (C.regex_matches_kv, Q.SPEAKER_LABEL_PAIRS),
    (C.regex_find, Q.FIRST_NUMBER_TOKEN),
    (C.regex_find_all, Q.CAPITALISED_WORDS),
    (C.to_string, Q.PAIR_AND_WORD_TEXT),
    (C.map_args, Q.TRIMMED_CAPTIONS),
    (C.values, Q.DURATION_VALUES),
    (C.flat_map_args, Q.COMMA_PIECES),
    (C.filter_rows, Q.LEAD_NAME_LINES),
    (C.filter_compare, Q.LONG_CAPTIONS),
    (C.filter_side_singleton, Q.LEAD_TERM_LINES),
    (C.filter_side_dict, Q.SHOW_101_LINES),
    (C.map_side_singleton, Q.DURATION_SHARES),
    (C.map_side_iter, Q.CAST_TERMS_PER_LINE),
    (C.map_side_dict, Q.CAPTION_NAMES),
    (C.flat_map_side_iter, Q.LINE_CAST_PAIRS),
    (C.flat_map_side_dict, Q.LEXICON_TAGGED_WORDS),
    (C.partition_by, Q.LANGUAGE_BUCKETS),
    (C.reshuffle, Q.ALL_CAPTIONS),
    (C.parquet_io, Q.ALL_CAPTIONS),
    (C.fixed_windows, Q.WINDOWED_LINES),
    (C.global_window, Q.SPEAKER_LINE_COUNTS),
    (C.line_window_report, Q.LINE_WINDOW_REPORTS),
    (C.windowed_word_count, Q.WINDOW_WORD_COUNTS),
    (C.with_timestamps, Q.CUE_EVENT_TIMES),
    (S.run_window_counts, Q.WINDOW_LINE_COUNTS),
    (S.run_caption_dedup, Q.DISTINCT_LINES_STREAMED),
    (S.run_keyword_lines, Q.LEAD_LINES_STREAMED),
    (S.run_keyword_word_counts, Q.LEAD_LINE_WORD_COUNTS),
    (S.run_term_mentions, Q.WINDOW_CAST_MENTIONS),
    (S.run_replay_dedup, Q.DISTINCT_REPLAYS),
    (D.caption_feed_load, Q.CLEAN_CAPTIONS),
    (D.speaker_mentions, Q.SPEAKER_MENTIONS),
    (D.caption_transcript_match, Q.SCRIPT_MATCH),
    (D.speaker_turns, Q.SPEAKER_TURNS),
    (D.caption_delay_report, Q.CAPTION_DELAYS),
    (D.trending_words, Q.WORDS_OF_THE_WEEK),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert got == want, diff(got, want)


def test_keyword_list_filter(spark, data_root):
    import pyarrow.parquet as pq
    from collections import Counter

    data_dir = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(data_dir, "caption_lines.parquet")).to_pylist()
    mixed = [t["term"] for t in pq.read_table(os.path.join(data_dir, "watch_terms.parquet")).to_pylist()
             if t["list_name"] == "mixed"]
    got = Counter(r.line_id for r in C.filter_contains_any(spark, data_dir).collect())
    assert got == Counter(r["line_id"] for r in rows if r["text"] is not None
                          and any(p in r["text"].lower() for p in mixed))
