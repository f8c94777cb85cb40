"""Measure feature drift between logged requests and the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from touchline.functions import named, rows_of, text, utc_date
from touchline.model.dataset import FEATURES
from touchline.operators.history import History
from touchline.operators.latest import latest_per_key
from touchline.session import materialize
from touchline.sources.requests import explode_records, parse_records

PSI_BINS = 10
# Lower bound on a bin's proportion, so that an empty bin doesn't make the PSI infinite.
MIN_SHARE = 0.0001


def compute_feature_drift(
    requests: DataFrame, labelled_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the valid record count, out-of-range count and `psi` per UTC day and feature.

    The range and deciles come from the 'train' split. `psi` is the population stability index over
    those deciles; above 0.25 it indicates significant drift. Requests are deduplicated by ID.
    """
    parsed_df = parse_records(
        requests.select("request_id", "requested_at", "payload"), features
    )
    records_df = explode_records(
        latest_per_key(parsed_df, ["request_id"], ["requested_at"]), features
    )
    unpivoted_df = records_df.filter("status = 'scored'").select(
        *named(request_date=utc_date("requested_at")), _feature_values(features)
    )
    # Small enough to broadcast: one row per feature.
    deciles_df = broadcast(
        materialize(_compute_deciles(labelled_df.filter("split = 'train'"), features))
    )
    bin_counts = ", ".join(
        f"count_if(bin = {bin_index})" for bin_index in range(PSI_BINS)
    )
    daily_counts_df = (
        unpivoted_df.join(deciles_df, "feature")
        .select("*", *named(bin="size(filter(cuts, cut -> cut < value))"))
        .groupBy("request_date", "feature")
        .agg(
            *named(
                records="count(*)",
                out_of_range="count_if(value NOT BETWEEN lowest AND highest)",
                tallies=f"array({bin_counts})",
            )
        )
    )
    actual = f"greatest(tallies[n] / records, {MIN_SHARE}D)"
    expected = f"greatest(share, {MIN_SHARE}D)"
    psi_terms = f"transform(shares, (share, n) -> ({actual} - {expected}) * ln({actual} / {expected}))"
    return daily_counts_df.join(deciles_df, "feature").select(
        *("request_date", "feature", "records", "out_of_range"),
        *named(psi=f"aggregate({psi_terms}, 0D, (total, term) -> total + term)"),
    )


def _compute_deciles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's range, distinct exact deciles (`cuts`) and bin fractions (`shares`)."""
    counts_df = materialize(
        df.select(_feature_values(features)).groupBy("feature", "value").count()
    )
    ranges_df = counts_df.groupBy("feature").agg(
        *named(total="sum(count)", lowest="min(value)", highest="max(value)")
    )
    cumulative_df = (
        History.of(counts_df, ["feature"], ["value"]).running({"below": "count"}).rows
    )
    crosses_decile = f"least({PSI_BINS} * reached div total, {PSI_BINS - 1}) > {PSI_BINS} * below div total"
    bin_fractions = """zip_with(array_append(steps.reached, total), array_prepend(steps.reached, 0L),
                         (upper, lower) -> (upper - lower) / total)"""
    return (
        cumulative_df.join(broadcast(ranges_df), "feature")
        .select("*", *named(reached="below + count"))
        .filter(crosses_decile)
        .groupBy(*ranges_df.columns)
        .agg(*named(steps="sort_array(collect_list(struct(value, reached)))"))
        .select(
            "feature",
            "lowest",
            "highest",
            *named(cuts="steps.value", shares=bin_fractions),
        )
    )


def _feature_values(features: Sequence[str]) -> Column:
    return rows_of(
        {"feature": text(name), "value": f"double({name})"} for name in features
    )
