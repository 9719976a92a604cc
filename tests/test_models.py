"""Tests for model accuracy on held-out backups and for target leakage."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chainwright.defaults import TRAINING_CUT
from chainwright.functions.times import timestamp_ntz_literal
from chainwright.models import queries
from chainwright.models.duration import predict_durations
from chainwright.models.failure_risk import FEATURES, add_features
from chainwright.models.habits import COUNT_COLUMNS, cluster_backup_patterns
from chainwright.plans.backups import attempts
from chainwright.sources.fleet import Fleet
from chainwright.sources.tables import StoredTable
from tests.building import at, backup, backups, make_df, collect_sorted, write_fleet
from tests.comparing import get_reference_table

EDGE_CASE_OVERRIDES = [
    {"end_time": None},
    {"end_time": at(-1)},
    {"error_number": None},
    {"database_name": None},
]


@pytest.fixture(scope="module")
def built_fleet(tmp_path_factory) -> str:
    """Write a fleet whose databases vary in size, schedule and failure rate.

    The command log includes nulls and duplicate rows.
    """
    rng, log_rows = Random(7), []
    for hour in range(0, 264, 2):
        for db_index in range(48):
            if hour % (2, 6, 24)[db_index % 3] == 0:
                failed = rng.random() < (0.6 if db_index % 4 == 0 else 0.02)
                kind = ("L" if hour % 24 else "F") + ("!" if failed else "")
                duration = timedelta(seconds=1.15**db_index * rng.uniform(0.8, 1.2))
                row = backup(kind, len(log_rows), f"db{db_index}", start_time=at(hour))
                overrides = (
                    rng.choice(EDGE_CASE_OVERRIDES) if rng.random() < 0.05 else {}
                )
                log_rows.append({**row, "end_time": at(hour) + duration, **overrides})
    return write_fleet(
        tmp_path_factory.mktemp("built"), command_log=log_rows + log_rows[::9]
    )


@pytest.fixture(params=["medium_fleet", "built_fleet"])
def fleet(request) -> str:
    return request.getfixturevalue(request.param)


def test_duration_model_beats_command_type_median_baseline(spark, fleet):
    actuals = (
        get_reference_table("good_backups", fleet).to_pandas().query("duration_us >= 0")
    )
    training = actuals[actuals.end_time < TRAINING_CUT]
    medians = training.groupby("command_type").duration_us.median() / 1e6
    scored = queries.backup_duration_model(spark, fleet).toPandas().merge(actuals)

    def mean_abs_log_error(predicted: pd.Series) -> float:
        return np.abs(np.log1p(predicted) - np.log1p(scored.actual_seconds)).mean()

    assert len(scored) == (actuals.start_time >= TRAINING_CUT).sum()
    assert (scored.predicted_seconds >= 0).all()
    assert mean_abs_log_error(scored.predicted_seconds) <= 0.6 * mean_abs_log_error(
        scored.command_type.map(medians)
    )


def test_duration_model_ignores_outcomes_after_training_cutoff(
    spark, small_fleet, tmp_path
):
    log_df = Fleet(spark, small_fleet).command_log
    delay = F.when(
        F.col("end_time") >= timestamp_ntz_literal(TRAINING_CUT), timedelta(hours=9)
    )
    delayed_df = log_df.where("end_time >= start_time").repartition(3)
    delayed_df = delayed_df.withColumn(
        "end_time", F.col("end_time") + delay.otherwise(timedelta(0))
    )
    original_predictions, delayed_predictions = (
        collect_sorted(
            predict_durations(df, TRAINING_CUT, str(tmp_path)).drop("actual_seconds")
        )
        for df in (log_df, delayed_df)
    )
    assert original_predictions == delayed_predictions


def test_unseen_databases_fall_back_to_command_type_duration(spark, tmp_path):
    log_rows = [
        *backups("L " * 20),
        backup("L", 30, "new"),
        backup("L", 30, instance="NEW"),
    ]
    predictions_df = predict_durations(
        make_df(spark, "command_log", log_rows), at(25), str(tmp_path)
    )
    assert collect_sorted(predictions_df, "predicted_seconds") == pytest.approx(
        [60, 60], rel=0.05
    )


def test_risk_model_ranks_failures_above_successes(spark, fleet, tmp_path):
    scored = queries.backup_failure_risk(spark, fleet, str(tmp_path)).toPandas()
    failure_count = scored.failed.sum()
    success_count = (~scored.failed).sum()
    roc_auc = (
        scored.risk.rank()[scored.failed].mean() - (failure_count + 1) / 2
    ) / success_count
    assert scored.risk.between(0, 1).all()
    assert failure_count >= 100 and roc_auc >= 0.7
    assert list(tmp_path.glob("failure_risk_model/*"))


def test_risk_features_use_only_preceding_ids(spark):
    log_rows = backups("L L! L L L", instance="recovers") + backups(
        "L L! L! L! L!", instance="fails"
    )
    attempts_df = attempts(make_df(spark, "command_log", log_rows))
    features_df = add_features(
        attempts_df.withColumn("failed", F.col("error_number") != 0)
    )
    ids = collect_sorted(features_df.select("id", *FEATURES).distinct(), "id")
    assert ids == [1, 2, 3, 4, 4, 5, 5]


def test_risk_model_handles_empty_training_set(spark, tmp_path):
    fleet = write_fleet(tmp_path, command_log=backups("F L!"))
    risks = collect_sorted(queries.backup_failure_risk(spark, fleet, cut=at(0)), "risk")
    assert len(risks) == 2 and all(0 < risk < 1 for risk in risks)


def test_clusters_are_compact_and_deterministic(spark, fleet, tmp_path):
    clustered_df = queries.backup_habit_clusters(spark, fleet, str(tmp_path))
    databases = clustered_df.toPandas()
    points = np.log1p(databases[list(COUNT_COLUMNS)])
    squared_errors = (
        points - points.groupby(databases.cluster_id).transform("mean")
    ) ** 2
    assert (
        squared_errors.to_numpy().sum()
        <= 0.2 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert set(databases.cluster_id) <= set(range(6))

    centroids_df = StoredTable(
        spark, f"{tmp_path}/habit_centres", ["cluster_id"]
    ).read()
    assert sum(collect_sorted(centroids_df, "database_count")) == len(databases)
    repartitioned_df = Fleet(spark, fleet).command_log.repartition(5)
    assert collect_sorted(cluster_backup_patterns(repartitioned_df)) == collect_sorted(
        clustered_df
    )


@pytest.mark.parametrize(("kinds", "databases"), [("F!", 0), ("X", 1)])
def test_clustering_handles_fewer_databases_than_clusters(spark, kinds, databases):
    clustered_df = cluster_backup_patterns(
        make_df(spark, "command_log", backups(kinds))
    )
    assert collect_sorted(clustered_df, "cluster_id") == [0] * databases
