"""Plan checks: Python only where user code is the point, pruned scans, pushed filters."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from reelspark.plans import captions as C
from reelspark.plans.subtitles import script_line_times

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsIn|PythonUDF")
PYTHON_JOBS = {"python_callable", "combine_custom"}
LAZY_JOBS = ["combine_globally", "combine_per_key", "combine_values", "count_rows", "distinct_rows", "group_by_key",
             "latest", "max_duration_per_episode", "mean_duration_per_speaker", "first_and_shortest_per_episode",
             "total_duration_per_show", "top", "top_global", "sample", "top_words", "episode_top_words",
             "first_token_counts", "speaker_word_counts", "co_group_by_key", "regex_all_groups", "regex_matches_kv",
             "regex_find", "regex_find_all", "regex_find_kv", "regex_replace_first", "to_string", "map_args",
             "values", "flat_map_args", "filter_rows", "filter_compare", "filter_side_dict", "map_side_singleton",
             "map_side_iter", "map_side_dict", "flat_map_side_iter", "flat_map_side_dict", "flatten", "reshuffle",
             "fixed_windows", "global_window", "reify", "line_window_report", "windowed_word_count",
             "python_callable", "combine_custom"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_python_runs_only_in_user_code_jobs(spark, data_dir, name):
    text = plan_text(getattr(C, name)(spark, data_dir))
    assert bool(PYTHON_NODES.search(text)) == (name in PYTHON_JOBS), text


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(C.top_words(spark, data_dir))
    assert re.search(r"ReadSchema: struct<text:string>", text), text
    text = plan_text(C.max_duration_per_episode(spark, data_dir))
    assert re.search(r"ReadSchema: struct<episode_id:bigint,duration_ms:int>", text), text


def test_comparison_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(C.filter_compare(spark, data_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(duration_ms,4000\)", text), text


def test_side_tables_are_broadcast_not_shuffled_with_the_feed(spark, data_dir):
    for job in (C.filter_side_dict, C.map_side_dict, C.flat_map_side_dict, C.filter_rows):
        text = plan_text(job(spark, data_dir))
        assert "SortMergeJoin" not in text and "CartesianProduct" not in text, text


def test_script_times_do_not_shuffle_the_feed_to_find_copies(spark, data_dir):
    text = plan_text(script_line_times(spark, data_dir))
    assert not re.search(r"hashpartitioning\([^)]*line_id", text), text


def test_window_counts_shuffle_texts_not_words(spark, data_dir):
    text = plan_text(C.windowed_word_count(spark, data_dir))
    assert "hashpartitioning(window_start" in text and not re.search(r"hashpartitioning\([^)]*word", text), text
