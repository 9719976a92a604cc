"""Predict backup failures from the outcomes of earlier attempts.

Failures tend to recur: a corrupt database or a full disk fails repeatedly. The features are the
previous outcome and the historical log odds of failure, per backup series and per instance. They
are computed from lower ids only, which prevents leakage of the current or any later outcome.
"""

import uuid
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import BACKUP_LOG, is_failed
from chainwright.functions.times import timestamp_ntz_literal
from chainwright.monitoring.failures import SERIES_KEY, filter_finished_attempts
from chainwright.operators.running import add_running_columns_by_id, agg_preceding
from chainwright.plans.backups import COMMAND_KEY, deduplicate_commands
from chainwright.sources.workspace import materialize

FEATURE_SCOPES = {"series": SERIES_KEY, "instance": ("instance",)}
FEATURES = (
    "is_log",
    "series_failing",
    "series_odds",
    "instance_failing",
    "instance_odds",
)

# Smoothing prior: with no history, the odds of failure are 0.1 to 3.
_PRIOR_FAILURES = 0.1
_PRIOR_SUCCESSES = 3.0
# Log odds are clipped to [-10, 10] and rounded to steps of 0.25 to bound feature cardinality.
_LOG_ODDS_STEP = 0.25
_LOG_ODDS_LIMIT = 10.0


def add_features(finished_attempts: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to deduplicated attempts that have a ``failed`` column."""
    features = finished_attempts.withColumn(
        "is_log", F.col("command_type") == BACKUP_LOG
    )
    for scope, keys in FEATURE_SCOPES.items():
        history = add_running_columns_by_id(
            features,
            keys,
            previous_id=agg_preceding(F.max, F.col("id")),
            failure_id=agg_preceding(F.max, F.when(F.col("failed"), F.col("id"))),
            failures=agg_preceding(F.sum, F.col("failed").cast("int")),
            successes=agg_preceding(F.sum, (~F.col("failed")).cast("int")),
        ).fillna(0, ["failures", "successes"])
        log_odds = F.ln(
            (F.col("failures") + _PRIOR_FAILURES)
            / (F.col("successes") + _PRIOR_SUCCESSES)
        )
        log_odds = F.least(
            F.greatest(log_odds, F.lit(-_LOG_ODDS_LIMIT)), F.lit(_LOG_ODDS_LIMIT)
        )
        is_failing = F.coalesce(
            F.col("failure_id") == F.col("previous_id"), F.lit(False)
        )
        features = history.select(
            *features.columns,
            is_failing.alias(f"{scope}_failing"),
            (F.rint(log_odds / _LOG_ODDS_STEP) * _LOG_ODDS_STEP).alias(f"{scope}_odds"),
        )
    return features


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def train_failure_model(finished_attempts: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model on deduplicated attempts.

    Rows with identical features and label are aggregated into at most about 100,000 weighted
    samples. The solver iterates over these in a deterministic order instead of the full history.
    """
    label = F.col("failed").cast("double").alias("label")
    samples = (
        add_features(finished_attempts)
        .groupBy(*FEATURES, label)
        .agg(F.sum(F.lit(1.0)).alias("weight"))
    )
    # Add one synthetic sample per class so the fit is well defined for a fleet with no failures.
    zero_features = (False, False, 0.0, False, 0.0)
    prior_samples = finished_attempts.sparkSession.createDataFrame(
        [
            (*zero_features, 1.0, _PRIOR_FAILURES),
            (*zero_features, 0.0, _PRIOR_SUCCESSES),
        ],
        samples.schema,
    )
    train_df = materialize(
        samples.union(prior_samples)
        .repartition(1)
        .sortWithinPartitions(samples.columns)
    )
    return LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=25).fit(
        _assemble_features(train_df)
    )


def score(model: LogisticRegressionModel, finished_attempts: DataFrame) -> DataFrame:
    """Add the predicted failure probability to each deduplicated attempt as ``risk``."""
    scored = model.transform(_assemble_features(add_features(finished_attempts)))
    return scored.select(
        *finished_attempts.columns,
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )


def predict_failures(
    command_log: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on attempts before ``cutoff``, save the model, and score attempts from then on."""
    with_end_time = filter_finished_attempts(command_log).filter(
        F.col("end_time").isNotNull()
    )
    finished_attempts = materialize(
        deduplicate_commands(
            with_end_time,
            "db_key",
            "command_type",
            "start_time",
            "end_time",
            is_failed().alias("failed"),
        )
    )
    model_path = (
        f"{output_dir}/failure_risk_model/{cutoff:%Y%m%d_%H%M%S}-{uuid.uuid4().hex}"
    )
    train_failure_model(
        finished_attempts.filter(
            F.greatest("start_time", "end_time") < timestamp_ntz_literal(cutoff)
        )
    ).save(model_path)
    scored = score(LogisticRegressionModel.load(model_path), finished_attempts)
    return scored.filter(F.col("start_time") >= timestamp_ntz_literal(cutoff)).select(
        *COMMAND_KEY, "risk", "failed"
    )
