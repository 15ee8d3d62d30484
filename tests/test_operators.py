"""Check the operators against brute-force results computed in Python."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from stridelake.functions.times import DAY_MS, time_bucket
from stridelake.operators.bags import same_rows
from stridelake.operators.components import connected_components
from stridelake.operators.matching import anti_join_by_key, semi_join_by_key
from stridelake.operators.medians import with_median_and_mad
from stridelake.operators.named_sql import run_sql_with_tables
from stridelake.operators.overlaps import count_overlaps
from stridelake.sources.scratch import cached
from tests.odd_export import LONG_MAX, LONG_MIN
from tests.support import assert_same_rows, make_df

SERIES_SCHEMA = "key string, time bigint, value int"


def generate_timestamps(rng, start, intervals, length):
    """Generate ascending timestamps from ``start``, with gaps sampled from ``intervals``."""
    timestamps = [start]
    while len(timestamps) < length:
        timestamps.append(timestamps[-1] + rng.choice(intervals))
    return timestamps


def test_time_bucket_matches_floor_division(spark):
    timestamps = [LONG_MIN, -DAY_MS - 1, -DAY_MS, -1, 0, DAY_MS - 1, DAY_MS, LONG_MAX]
    buckets_df = make_df(spark, zip(timestamps), "time bigint").select(
        "time", time_bucket("time", DAY_MS)
    )
    assert dict(buckets_df.collect()) == {ts: ts // DAY_MS for ts in timestamps}


def test_join_keys_ignore_case_but_not_whitespace_and_never_match_null(spark):
    left_df = make_df(spark, zip(["É", "é", "é", "é ", "", None, "b"]), "key string")
    right_df = make_df(spark, zip(["é", "É", "", None]), "name string")
    assert_same_rows(
        semi_join_by_key(left_df, "key", right_df, "name"), zip(["É", "é", "é", ""])
    )
    assert_same_rows(
        anti_join_by_key(left_df, "key", right_df, "name"), zip(["é ", None, "b"])
    )


def test_same_rows_uses_multiset_equality(spark):
    def make_values_df(*values):
        return make_df(spark, zip(values), "value double")

    assert same_rows(
        make_values_df(1, None, float("nan")), make_values_df(float("nan"), 1, None)
    )
    assert not same_rows(make_values_df(1, 1, 2), make_values_df(1, 2, 2))
    assert not same_rows(make_values_df(1, 1), make_values_df(2, 2))
    assert not same_rows(
        *(make_df(spark, [row], "a int, b int") for row in [(1, None), (None, 1)])
    )


@pytest.mark.parametrize("max_rows_in_memory", [16, 100_000])
def test_median_and_mad_are_exact_for_any_group_size(spark, max_rows_in_memory):
    rng = random.Random(4)
    groups = {
        "odd": [rng.gauss(10, 1) for _ in range(501)],
        "even": [rng.gauss(-10, 1) for _ in range(500)],
        "ties": [float(rng.randrange(3)) for _ in range(200)],
        "constant": [7.0] * 50,
        "two halves": [1.0] * 40 + [9.0] * 40,
        "far outlier": [1e150, *(rng.random() for _ in range(99))],
        "small": [1.0, 2.0, 4.0, 8.0],
    }
    expected = []
    for key, values in groups.items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        expected += [(key, value, median, mad) for value in values]
    df = make_df(spark, [row[:2] for row in expected], "key string, value double")
    result_df = with_median_and_mad(df, "key", "value", max_rows_in_memory)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(300, 400))]
    edges += [(501, 502), (502, 500), (500, 501), (501, 500), (600, 600)]
    expected = [(node, 0) for node in range(1, 200)] + [(501, 500), (502, 500)]
    expected += [(node, 300) for node in (*range(301, 400), 999)]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("at_least", [1, 5])
def test_count_overlaps_includes_high_frequency_elements(spark, at_least):
    rng = random.Random(6)

    def generate_skewed_memberships():
        return {
            (set_id, min(rng.choices(range(40), k=3)))
            for set_id in range(25)
            for _ in range(12)
        }

    left = generate_skewed_memberships()
    right = generate_skewed_memberships()
    inverted_index = defaultdict(list)
    for right_id, element in right:
        inverted_index[element].append(right_id)
    overlaps = Counter(
        (left_id, right_id)
        for left_id, element in left
        for right_id in inverted_index[element]
    )
    dfs = make_df(spark, left, "a int, element int"), make_df(
        spark, right, "b int, element int"
    )
    assert_same_rows(
        count_overlaps(*dfs, "element", at_least),
        [(*pair, count) for pair, count in overlaps.items() if count >= at_least],
    )


def test_run_sql_keeps_input_dataframe_cached(spark):
    with cached(spark.range(4)) as df:
        assert run_sql_with_tables(
            spark, "SELECT count(*) FROM mine", {"mine": df}
        ).first() == (4,)
        assert df.storageLevel.useMemory


def test_table_aliases_are_scoped_to_one_statement(spark):
    spark.range(7).createOrReplaceTempView("mine")
    statement = "WITH n AS (SELECT count(*) FROM mine JOIN other USING (id)) SELECT *, '{}' FROM n"
    first_df = run_sql_with_tables(
        spark, statement, {"mine": spark.range(2), "other": spark.range(9)}
    )
    second_df = run_sql_with_tables(
        spark, statement, {"mine": spark.range(3), "other": spark.range(9)}
    )
    assert (first_df.first(), second_df.first()) == ((2, "{}"), (3, "{}"))
    assert spark.table("mine").count() == 7
    assert not spark.catalog.tableExists("other")
