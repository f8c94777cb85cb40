"""Test the generic operators against brute-force implementations and check their physical plans."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.support import index_by_key, get_physical_plan, to_sorted_tuples
from touchline.functions import named, percent, ratio, text
from touchline.operators import checks
from touchline.operators.asof import asof_join
from touchline.operators.components import connected_components
from touchline.operators.history import HOT_KEY_ROWS_SETTING, History
from touchline.operators.latest import latest_per_key
from touchline.operators.lookup import lookup_join
from touchline.operators.ranking import Rank, filter_top_ranked, with_ranks
from touchline.operators.smoothing import smooth
from touchline.session import materialize, create_report_df


def round_half_away_from_zero(value: Fraction, digits: int) -> float:
    units = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return (units if value >= 0 else -units) / 10**digits


def test_ratios_round_exact_values_half_away_from_zero(spark):
    pairs = [(a, b) for a in range(-90, 210) for b in (1, 3, 8, 40, 80, 200, 2000)]
    df = create_report_df(spark, [*pairs, (10**12 + 1, 8), (5, 0)], "a bigint, b int")
    result_df = df.select("*", *named(ratio=ratio("a", "b"), percent=percent("a", "b")))
    for a, b, quotient, percentage in result_df.collect():
        assert quotient == (round_half_away_from_zero(Fraction(a, b), 2) if b else None)
        assert percentage == (
            round_half_away_from_zero(Fraction(100 * a, b), 1) if b else None
        )


def test_text_literals_escape_quotes_and_backslashes(spark):
    value = "it's a \\ and a \\' in Łódź"
    assert spark.sql(f"SELECT {text(value)}").first()[0] == value


def test_latest_per_key_deduplicates_before_shuffle(spark):
    df = materialize(
        spark.range(30).selectExpr("nullif(id % 3, 0) AS k", "nullif(id, 29) AS v")
    )
    latest_df = latest_per_key(df, ["k"], ["v"])
    assert to_sorted_tuples(latest_df) == [(None, 27), (1, 28), (2, 26)]
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = create_report_df(spark, [("a",), ("b",), (None,)], "k string")
    lookup_df = create_report_df(spark, [("a", 1), (None, 2)], "k string, v int")
    assert to_sorted_tuples(lookup_join(df, lookup_df, ["k"])) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]
    assert to_sorted_tuples(
        lookup_join(df, lookup_df, ["k"], "inner", match_nulls=True)
    ) == [(None, 2), ("a", 1)]


def test_lookup_join_allows_aqe_skew_join_with_aggregated_table(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "string(if(id % 10 > 0, 0, id)) AS k", "id"
    )
    joined_df = lookup_join(df, df.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("hot_key_rows", [1, 40, 1_000_000])
def test_history_is_independent_of_slice_boundaries(spark, configure, hot_key_rows):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    rng = random.Random(3)
    data = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            step,
            rng.choice([None, None, 1, 2, 3]),
        )
        for step in range(300)
    ] + [("single", 300, 7)]
    history = (
        History.of(
            create_report_df(spark, data, "k string, step int, v int"), ["k"], ["step"]
        )
        .trailing({"two": ("v", 2), "nine": ("v", 9)})
        .running(totals={"total": "v"}, latest={"last": "v"})
    )
    assert (history.sliced is None) == (hot_key_rows == 1_000_000)

    def sum_non_null(values):
        non_null = [value for value in values if value is not None]
        return sum(non_null) if non_null else None

    actual = index_by_key(history.rows, "step")
    assert len(actual) == len(data)
    for key, step, _ in data:
        prior = [v for k, s, v in data if k == key and s < step]
        last = next((value for value in reversed(prior) if value is not None), None)
        assert actual[step][3:] == (
            sum_non_null(prior[-2:]),
            sum_non_null(prior[-9:]),
            sum_non_null(prior) or 0,
            last,
        )


def test_history_splits_hot_key_evenly_within_single_date(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: 1000})
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS k", "0 AS day", "id")
    slice_sizes = (
        History.of(df, ["k"], ["day", "id"])
        .sliced.groupBy("k", "_slice")
        .count()
        .collect()
    )
    assert {row.k for row in slice_sizes} == {-1}
    assert max(row["count"] for row in slice_sizes) < 1000


@pytest.mark.parametrize("inclusive, hot_key_rows", [(True, 1_000_000), (False, 10)])
def test_asof_join_finds_latest_fact(spark, configure, inclusive, hot_key_rows):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    rng = random.Random(5)
    times = [None, *range(12)]
    facts = [(rng.choice(["a", "b", None]), rng.choice(times), n) for n in range(40)]
    probes = [
        (rng.choice(["a", "b", "c", None]), rng.choice(times), n) for n in range(80)
    ]
    joined_df = asof_join(
        create_report_df(spark, probes, "k string, asked int, probe int"),
        create_report_df(spark, facts, "k string, known int, fact int"),
        ["k"],
        "asked",
        "known",
        "fact",
        inclusive,
    )
    actual = index_by_key(joined_df, "probe")
    for key, probe_time, probe in probes:
        candidates = [
            (fact_time, fact)
            for k, fact_time, fact in facts
            if None not in (key, probe_time, fact_time)
            and k == key
            and fact_time < probe_time + inclusive
        ]
        assert (actual[probe].known, actual[probe].fact) == max(
            candidates, default=(None, None)
        )


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(11)
    values = [
        None,
        0.0,
        -2.5,
        1e12,
        *(round(rng.uniform(-3, 40), 1) for _ in range(60)),
    ]
    data = [
        (n, rng.choice(["x", "y", None]), rng.choice(values), n % 3) for n in range(400)
    ]
    return data, create_report_df(
        spark, data, "id int, grp string, score double, extra int"
    )


@pytest.mark.parametrize(
    "within, hot_key_rows", [((), 1000), ((), 20), (("grp",), 1000)]
)
def test_rank_and_dense_rank_match_brute_force(scores, configure, within, hot_key_rows):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    data, df = scores
    ranks = [
        Rank("gapped", "score"),
        Rank("dense", "score", lowest_first=True, dense=True),
    ]
    ranked_df = with_ranks(df, ranks, within)
    actual = index_by_key(ranked_df, "id")
    for n, group, score, _ in data:
        group_scores = [
            s for _, g, s, _ in data if s is not None and (g == group or not within)
        ]
        expected = (None, None)
        if score is not None:
            higher = [s for s in group_scores if s > score]
            lower = {s for s in group_scores if s < score}
            expected = (1 + len(higher), 1 + len(lower))
        assert (actual[n].gapped, actual[n].dense) == expected
    assert "SinglePartition" not in get_physical_plan(ranked_df)


@pytest.mark.parametrize("within", [(), ("grp",)])
def test_filter_top_ranked_keeps_all_ties(scores, within):
    data = [row for row in scores[0] if row[2] is not None]
    expected = []
    for n, group, score, extra in data:
        rank = 1 + sum(
            (s, -e) > (score, -extra) for _, g, s, e in data if g == group or not within
        )
        if rank <= 7:
            expected.append((n, rank))
    top_df = filter_top_ranked(
        scores[1].filter("score IS NOT NULL"), ["score", "-extra"], 7, within
    )
    assert to_sorted_tuples(top_df, "id", "rank") == expected


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = random.Random(2).sample(range(100), 40)
    chain = list(zip(nodes, nodes[1:]))
    star = [(500, leaf) for leaf in range(400, 420)]
    edges_df = create_report_df(
        spark, [*chain, *star, *star, (900, 900)], "a int, b int"
    )
    expected = [(node, min(nodes)) for node in nodes if node != min(nodes)]
    expected += [(node, 400) for node in [*range(401, 420), 500]]
    assert to_sorted_tuples(connected_components(edges_df, "a", "b")) == sorted(
        expected
    )


def test_smoothing_solves_linear_system(spark):
    num_nodes, rng = 14, np.random.default_rng(4)
    weights = np.triu(rng.integers(0, 4, (num_nodes, num_nodes)), 1)
    # The last two nodes form an isolated component, which is the slowest case to converge.
    weights[:, -2:] = 0
    weights[-2, -1] = 5
    weights += weights.T
    initial_values = rng.random(num_nodes)
    normalized_weights = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.5 * normalized_weights, 0.5 * initial_values
    )

    nodes_df = create_report_df(
        spark, list(enumerate(initial_values)), "node int, own double"
    )
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    edges_df = create_report_df(spark, edges, "node int, neighbour int, weight bigint")
    actual = np.array(
        to_sorted_tuples(
            smooth(nodes_df, edges_df, 0.5, 1e-9), "node", "neighbour_mean", "value"
        )
    )
    assert actual[:, 2] == pytest.approx(expected, abs=1e-9)
    assert actual[:, 1] == pytest.approx(normalized_weights @ expected, abs=1e-9)


def test_checks_evaluate_all_metrics_in_single_scan(spark):
    df = materialize(
        spark.range(100).selectExpr("nullif(id, 7) AS a", "nullif(id % 20, 0) AS b")
    )
    results_df = checks.evaluate_checks(
        df,
        [
            checks.min_rows("enough", 100),
            *checks.no_nulls(["a", "b"], warn_under_percent=5),
            checks.unique("repeats", ["b"]),
        ],
    )
    assert to_sorted_tuples(results_df) == [
        ("enough", 100, "PASS"),
        ("null_a", 1, "WARN"),
        ("null_b", 5, "FAIL"),
        ("repeats", 80, "FAIL"),
    ]
    assert get_physical_plan(results_df).count("FileScan") == 1


def test_checks_report_on_empty_dataset(spark):
    results_df = checks.verify_checks(
        spark.range(0), [checks.min_rows("rows"), *checks.no_nulls(["id"])]
    )
    assert to_sorted_tuples(results_df) == [("null_id", 0, True), ("rows", 0, False)]
