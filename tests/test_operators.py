import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tipoff.operators.joins import asof_lookup, lookup_join
from tipoff.operators.ordering import number_rows, add_exclusive_running_sums
from tipoff.operators.roc import area_under_roc, roc_points
from tipoff.operators.splits import (
    assign_folds,
    fold_statistics,
    ordered_train_test_split,
)
from tipoff.operators.summaries import (
    estimate_auc,
    estimate_percentiles,
    estimate_roc,
    summarise_quantiles,
    summarise_scores,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_asof_lookup_deduplicates_probe_time_buckets_before_forward_fill(spark, capsys):
    probes = spark.range(100).selectExpr("id % 2 AS team", "id AS asked")
    snapshots = spark.range(10).selectExpr("id % 2 AS team", "id * 9 AS taken")
    time_cols = {"probe_time": "asked", "snapshot_time": "taken"}
    asof_lookup(probes, snapshots, key="team", span=50, **time_cols).explain()
    dedup_pattern = r"HashAggregate\(keys=\[team#\w+, _stretch#\w+\], functions=\[\]"
    assert re.search(dedup_pattern, capsys.readouterr().out)


@pytest.mark.parametrize("span", [None, 1, 7, 1000])
def test_asof_lookup_returns_latest_strictly_earlier_snapshot(spark, span):
    rng = random.Random(1)
    keys = [1, 1, 1, 2, 3, None]
    times = [*range(-30, 60), None]
    probes = [(rng.choice([*keys, 4]), rng.choice(times)) for _ in range(300)]
    snapshots = [
        (rng.choice(keys), rng.choice(times), number, rng.choice([number, None]))
        for number in range(90)
    ]
    actual = asof_lookup(
        spark.createDataFrame(probes, "team int, day int"),
        spark.createDataFrame(
            snapshots, "team int, published int, number int, value int"
        ),
        key="team",
        probe_time="day",
        snapshot_time="published",
        tie_break=["number"],
        span=span,
    ).collect()

    valid_snapshots = [snapshot for snapshot in snapshots if None not in snapshot[:2]]
    expected = [
        (team, day, *max(earlier))
        for team, day in set(probes)
        if day is not None
        and (earlier := [s[1:] for s in valid_snapshots if s[0] == team and s[1] < day])
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize(("match_nulls", "for_null"), [(False, None), (True, "none")])
def test_lookup_join_returns_each_fact_row_once(spark, match_nulls, for_null):
    facts = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 2), (4, None)], "game int, home int"
    )
    lookup = spark.createDataFrame(
        [(1, "one"), (None, "none")], "team int, name string"
    )
    joined = lookup_join(
        facts, lookup, {"home": "team"}, suffix="_home", match_nulls=match_nulls
    )
    assert joined.columns == ["game", "home", "name_home"]
    assert [row.name_home for row in sorted(joined.collect())] == [
        "one",
        "one",
        None,
        for_null,
    ]


def skewed_rows(spark):
    rng = random.Random(2)
    names = ["hot"] * 6 + ["a", "z", None]
    rows = [(rng.choice(names), key) for key in rng.sample(range(999), 500)]
    return rows, spark.createDataFrame(rows, "name string, key int")


def test_row_numbers_are_contiguous_across_partitions(spark):
    rows, df = skewed_rows(spark)
    numbered = number_rows(df, ["key"], size="n").select("key", "ordinal", "n")
    keys = sorted(key for _, key in rows)
    assert sorted(numbered.collect()) == [
        (key, ordinal, 500) for ordinal, key in enumerate(keys)
    ]


def test_row_numbers_and_running_sums_reset_per_group(spark):
    rows, df = skewed_rows(spark)
    preceding_keys, expected = defaultdict(list), {}
    for name, key in sorted(rows, key=lambda row: -row[1]):
        expected[key] = (len(preceding_keys[name]), sum(preceding_keys[name]))
        preceding_keys[name].append(key)
    numbered = number_rows(df, [F.desc("key")], ["name"])
    summed = add_exclusive_running_sums(
        numbered, {"total": "key"}, [F.desc("key")], ["name"]
    )
    assert {row.key: (row.ordinal, row.total) for row in summed.collect()} == expected


@pytest.mark.parametrize(
    ("rows", "test_rows"), [(1, 1), (2, 1), (10, 3), (11, 4), (14976, 4493)]
)
def test_split_holds_out_last_30_percent_rounded_up(spark, rows, test_rows):
    split_df = ordered_train_test_split(spark.range(rows), ["id"]).orderBy("id")
    expected = ["train"] * (rows - test_rows) + ["test"] * test_rows
    assert [row.split_name for row in split_df.collect()] == expected


def test_folds_are_stratified_and_contiguous_per_label(spark):
    labels = np.random.default_rng(3).binomial(1, 0.7, 103)
    df = spark.createDataFrame(enumerate(labels.tolist()), "place int, label int")
    folds = assign_folds(df, "label", ["place"]).orderBy("place").toPandas()["fold"]
    assert folds.tolist() == brute_force.assign_stratified_folds(labels).tolist()


def test_fold_statistics(spark):
    statistics = fold_statistics(F.lit([0.60, 0.62, 0.64, 0.66, 0.68]))
    result = spark.range(1).select(*statistics.values()).first()
    assert result == pytest.approx((0.64, 0.028284, 0.014142, 0.036354), abs=1e-6)


def test_roc_gives_ties_half_credit_and_drops_redundant_points(spark):
    scores = [
        (0.9, 1),
        (0.8, 1),
        (0.7, 1),
        (0.5, 1),
        (0.5, 0),
        (0.3, 0),
        (0.2, 1),
        (0.1, 0),
    ]
    df = spark.createDataFrame(scores, "score double, label int").withColumn(
        "model", F.lit(0)
    )
    assert area_under_roc(df, ["model"], "score", "label").collect() == [
        (0, 5, 3, 12.5 / 15)
    ]
    points = roc_points(df, ["model"], "score", "label")
    assert sorted(
        points.select("false_positives", "true_positives", "threshold").collect()
    ) == [
        (0, 0, None),
        (0, 1, 0.9),
        (0, 3, 0.7),
        (1, 4, 0.5),
        (2, 4, 0.3),
        (2, 5, 0.2),
        (3, 5, 0.1),
    ]


@pytest.fixture(scope="module")
def many_cases():
    """Generate continuous, heavily tied and extreme-valued scores that drift across batches."""
    rng, size = np.random.default_rng(4), 60_000
    label = rng.binomial(1, 0.6, size)
    batch = rng.choice(3, size, p=[0.9, 0.0995, 0.0005])
    base_scores = rng.normal(label + batch, 1)
    scores = {
        "smooth": base_scores,
        "tied": np.where(rng.random(size) < 0.6, 0.5, base_scores.round()),
        "wild": np.sinh(base_scores * 40),
    }
    return pd.concat(
        pd.DataFrame({"source": name, "score": score, "label": label, "batch": batch})
        for name, score in scores.items()
    )


def summarise_in_batches(df):
    first, second, third = (
        summarise_scores(
            df.where(F.col("batch") == batch), ["source"], "score", "label"
        )
        for batch in range(3)
    )
    return first.union(second).union(third)


def test_negated_scores_have_complementary_auc(spark, many_cases):
    df = spark.createDataFrame(many_cases).withColumn("negated", -F.col("score"))
    original, negated = (
        sorted(area_under_roc(df, ["source"], score_col, "label").collect())
        for score_col in ("score", "negated")
    )
    assert [a.auc + b.auc for a, b in zip(original, negated)] == pytest.approx(
        [1, 1, 1], abs=1e-12
    )


def test_auc_from_batch_summaries_approximates_exact_auc(spark, many_cases):
    df = spark.createDataFrame(many_cases)
    exact = sorted(area_under_roc(df, ["source"], "score", "label").collect())
    estimated = sorted(estimate_auc(summarise_in_batches(df), ["source"]).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.0012
    )


def test_estimated_roc_points_match_exact_curve(spark, many_cases):
    summaries = summarise_in_batches(spark.createDataFrame(many_cases))
    curves = estimate_roc(summaries, ["source"], 100).toPandas().sort_values("point_no")
    for source, pdf in many_cases.groupby("source"):
        curve = curves[curves.source == source]
        score = pdf.score.to_numpy()
        assert curve.point_no.tolist() == list(range(1, 101))
        assert (
            curve.threshold.isin(score).all()
            and curve.threshold.is_monotonic_decreasing
        )
        for point in curve.itertuples():
            predicted_positive = score >= point.threshold
            assert (score > point.threshold).mean() - 0.002 <= point.point_no / 100
            assert predicted_positive.mean() + 0.002 >= point.point_no / 100
            rates = [predicted_positive[pdf.label == label].mean() for label in (0, 1)]
            assert [point.fpr, point.tpr] == pytest.approx(rates, abs=0.002)


def test_percentiles_from_partial_summaries_are_within_rank_error(
    spark, many_cases, monkeypatch
):
    monkeypatch.setattr("tipoff.operators.summaries.PARTITIONS_PER_SUMMARY", 2)
    df = spark.createDataFrame(many_cases).repartition(6, "score")
    summaries = summarise_quantiles(df, ["source"], "score")
    assert summaries.where("source = 'smooth'").count() == 3
    percentiles = estimate_percentiles(summaries, ["source"]).collect()
    scores = {
        source: pdf.score.to_numpy() for source, pdf in many_cases.groupby("source")
    }
    assert len({row[:2] for row in percentiles}) == len(percentiles) == 300
    for source, pct, value in percentiles:
        assert (scores[source] < value).mean() - 0.0006 <= pct / 100
        assert (scores[source] <= value).mean() + 0.0006 >= pct / 100
