"""Streaming jobs that score upcoming games and monitor forecaster performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.ml.catalog import Classifier
from tipoff.ml.stages import PROBABILITY
from tipoff.operators.cleaning import drop_incomplete
from tipoff.operators.joins import lookup_join
from tipoff.operators.roc import sum_counts, auc_from_counts, count_by_score
from tipoff.plans.features import SourceTables, LeagueHistory
from tipoff.plans.forecasts import FORECASTER, SCORE, forecast_cases, game_outcomes
from tipoff.plans.scoring import UPCOMING_GAME_SCHEMA, fit_and_save, score_planned
from tipoff.schemas import LABEL
from tipoff.sources.folders import Folder
from tipoff.sources.inputs import read_input
from tipoff.sources.local import create_local_dataframe
from tipoff.sources.outputs import StoredTable, current_paths, load_model
from tipoff.sources.partitioned import PartitionedTable
from tipoff.sources.scratch import materialize, output_folder
from tipoff.streaming.runner import AVAILABLE_NOW, TriggerConfig, empty_batch_like

_FORECASTER_MONTH_KEY = (FORECASTER, "month_start")
_MONTHLY_AUC_SCHEMA = "forecaster string, month_start date, positives bigint, negatives bigint, auc double"


def stream_score_upcoming(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each upcoming game once, as it arrives.

    The model is loaded from ``model_dir``. If omitted, the first run fits and saves a linear
    discriminant model before the stream starts, and later runs reuse it.
    """
    folder = output_folder(spark, output_dir) / "stream_score_upcoming"
    history = LeagueHistory.of(SourceTables.read(spark, data_dir))
    model_folder = Folder(spark, str(model_dir)) if model_dir else folder / "model"
    if not model_dir and not current_paths(model_folder):
        fit_and_save(Classifier("linear_discriminant"), history, model_folder)
    model = load_model(model_folder)
    predictions = StoredTable(folder / "predictions", UPCOMING_GAME_SCHEMA.names)
    upcoming_games = drop_incomplete(
        pace.read(spark, data_dir, "upcoming_games")
    ).dropDuplicates()
    pace.for_each_batch(
        upcoming_games,
        lambda games, _: predictions.upsert(score_planned(model, history, games)),
        folder,
    )
    return predictions.read(
        if_absent=empty_batch_like(upcoming_games).withColumn(PROBABILITY, F.lit(0.0))
    )


def stream_forecast_auc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the exact AUC per forecaster and issue month, updating it for late-arriving scores.

    Each batch stores its counts per score, partitioned by quarter. Only the affected quarters are
    read, and AUC is recomputed only for the affected months.
    """
    folder = output_folder(spark, output_dir) / "stream_forecast_auc"
    quarter_expr = "year(month_start) * 10 + quarter(month_start)"
    counts = PartitionedTable(
        folder / "score_counts", ("batch", *_FORECASTER_MONTH_KEY, SCORE), quarter_expr
    )
    monthly_auc = StoredTable(folder / "monthly_auc", _FORECASTER_MONTH_KEY)
    outcomes = materialize(game_outcomes(read_input(spark, data_dir, "games")))
    forecasts = (
        pace.read(spark, data_dir, "forecasts")
        .filter(F.col("issued_at").isNotNull())
        .withColumn("month_start", F.trunc(F.col("issued_at").cast("date"), "month"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_counts = materialize(
            count_by_score(
                forecast_cases(batch_df, outcomes), _FORECASTER_MONTH_KEY, SCORE, LABEL
            )
        )
        counts.upsert(new_counts.withColumn("batch", F.lit(batch_id).cast("bigint")))
        affected_keys = new_counts.select(*_FORECASTER_MONTH_KEY).distinct()
        quarter_counts = counts.read(counts.partitions_of(new_counts))
        month_counts = lookup_join(
            quarter_counts, affected_keys, _FORECASTER_MONTH_KEY, how="left_semi"
        )
        monthly_auc.upsert(
            auc_from_counts(
                sum_counts(month_counts, [*_FORECASTER_MONTH_KEY, SCORE]),
                _FORECASTER_MONTH_KEY,
            )
        )

    pace.for_each_batch(forecasts, process_batch, folder)
    return monthly_auc.read(
        if_absent=create_local_dataframe(spark, [], _MONTHLY_AUC_SCHEMA)
    )
