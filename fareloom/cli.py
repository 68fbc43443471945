"""Run a job from the command line: `python -m fareloom JOB [options]`."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fareloom.jobs import experiments, inference, ingest, reports, training
from fareloom.jobs.backtest import backtest_monthly_retraining
from fareloom.jobs.promotion import promote_challengers
from fareloom.operators.features import with_features
from fareloom.plans.index import discover_queries
from fareloom.schemas import (
    EVAL_PAIRS,
    KEY,
    LINEAGE_COLUMNS,
    PREDICTION,
    PREDICTION_LOG,
    SCORING_REQUESTS,
    TRIPS,
)
from fareloom.session import build_session
from fareloom.settings import Settings, load_settings
from fareloom.sources.readers import read_source
from fareloom.sources.registry import CHALLENGER, CHAMPION, AliasedModel
from fareloom.sources.warehouse import Warehouse
from fareloom.streaming import features, quality, scoring
from fareloom.streaming.inputs import read_stream
from fareloom.streaming.outputs import run_streams

# Settings that can be overridden by a CLI option of the same name.
OVERRIDABLE_SETTINGS = [
    field.name for field in fields(Settings) if field.name != "training"
]


@dataclass(frozen=True)
class Commands:
    """CLI subcommands, one public method per job. Return values are printed."""

    warehouse: Warehouse
    options: argparse.Namespace

    def import_tables(self) -> None:
        """Import the feature table, prediction log and registry from --data-dir into an empty warehouse."""
        ingest.import_tables(self.options.data_dir, self.warehouse)

    def load_trips(self) -> DataFrame:
        """Load valid trips and quarantine those without a key or fare."""
        return ingest.load_trips(self._trips(), self.warehouse)

    def build_features(self) -> None:
        """Rebuild the feature table from all trips."""
        ingest.build_feature_table(self._trips(), self.warehouse)

    def refresh_features(self) -> None:
        """Upsert trip features into the feature table, preserving existing keys."""
        ingest.refresh_feature_table(self._trips(), self.warehouse)

    def deploy(self) -> training.TrainingOutcome:
        """Run the initial deployment: build features, train and register the first model, and score with it."""
        return training.deploy_first_model(
            self._trips(), self.warehouse, self.options.run_time
        )

    def train(self) -> training.TrainingOutcome:
        """Train and evaluate a model, and register it as the challenger (monthly job)."""
        return training.train_fare_model(
            self._trips(), self.warehouse, self.options.run_time
        )

    def continue_champion(self) -> DataFrame:
        """Continue boosting from the champion and register the result as the challenger."""
        trips = with_features(self._trips())
        options = self.options
        return experiments.continue_champion(
            trips, self.warehouse, options.run_time, options.n_trees
        )

    def backtest(self) -> DataFrame:
        """Backtest monthly retraining on historical trips, skipping completed months."""
        return backtest_monthly_retraining(with_features(self._trips()), self.warehouse)

    def promote(self) -> str:
        """Promote the challenger to champion."""
        challenger = (
            self.warehouse.registry.open()
            .load(self.warehouse.settings.model_name, CHALLENGER)
            .version
        )
        self.warehouse.registry.set_alias(
            challenger.model_name, CHAMPION, challenger.version
        )
        return (
            f"version {challenger.version} of {challenger.model_name} is the champion"
        )

    def promote_if_better(self) -> DataFrame:
        """Promote each model's challenger if it outperforms the champion on the holdout set."""
        return promote_challengers(
            with_features(self._trips()), self.warehouse, self.options.run_time
        )

    def score_all_keys(self) -> DataFrame:
        """Score the entire feature table and log the predictions."""
        return inference.score_all_feature_rows(self.warehouse, self.options.run_time)

    def score_mock(self) -> DataFrame:
        """Score mock trips sampled from the feature table and log the predictions (weekly job)."""
        return inference.score_mock_trips(
            self.warehouse.features(), *self._scoring_context(), self.options.n_trips
        )

    def score_requests(self) -> DataFrame:
        """Score the requests and log the predictions."""
        return inference.score_requests(self._requests(), *self._scoring_context())

    def score_new_keys(self) -> DataFrame:
        """Score the feature rows that have no logged prediction yet."""
        return inference.score_new_feature_rows(
            self.warehouse.features(), *self._scoring_context()
        )

    def backfill(self) -> list[str]:
        """Backfill missed Monday runs for the scoring requests."""
        registry, warehouse, run_time = self._scoring_context()
        return inference.backfill_weeks(
            self._requests(), registry, warehouse, until=run_time
        )

    def compact_log(self) -> DataFrame:
        """Compact the prediction log into date partitions, removing duplicates from retried appends."""
        return inference.compact_log(
            self.warehouse.prediction_log.read(), self.warehouse.prediction_log
        )

    def report_residuals(self) -> DataFrame:
        """Write the data tables for the champion's residual plots."""
        return reports.report_residuals(
            with_features(self._trips()), self.warehouse.registry.open(), self.warehouse
        )

    def report_explanations(self) -> DataFrame:
        """Write attributions and feature importance for the champion and challenger."""
        return reports.report_explanations(
            self.warehouse.features(), self.warehouse.registry.open(), self.warehouse
        )

    def report_plots(self) -> DataFrame:
        """Write the attributions and a data table for each attribution plot."""
        warehouse = self.warehouse
        trips = with_features(self._trips())
        return reports.report_explanation_plots(
            warehouse.features(), trips, warehouse.registry.open(), warehouse
        )

    def follow_trips(self) -> None:
        """Stream the trips directory into the feature table and the daily feature ranges."""
        warehouse = self.warehouse
        trips = self._stream(self.warehouse.settings.trips, TRIPS)
        self._run(
            *features.upsert_features(trips, warehouse),
            features.track_daily_ranges(trips, warehouse),
        )

    def follow_trip_scores(self) -> None:
        """Score trips streamed from the trips directory using their stored features."""
        warehouse = self.warehouse
        trips = self._stream(self.warehouse.settings.trips, TRIPS)
        self._run(
            scoring.score_trip_stream(
                trips, warehouse.features(), self._model().trees, warehouse
            )
        )

    def follow_requests(self) -> None:
        """Score requests streamed from the requests directory and track daily feature importance."""
        requests = self._stream(
            self.warehouse.settings.scoring_requests, SCORING_REQUESTS
        )
        model = self._model()
        self._run(
            scoring.score_request_stream(requests, model, self.warehouse),
            quality.track_daily_importance(requests, model.trees, self.warehouse),
        )

    def follow_log(self) -> None:
        """Stream the prediction log to serve each trip's latest prediction and join predictions to actual fares."""
        schema = StructType(
            [PREDICTION_LOG[name] for name in (KEY, PREDICTION, *LINEAGE_COLUMNS)]
        )
        log = read_stream(
            self.warehouse.spark,
            self.warehouse.prediction_log.appended_files,
            schema,
            optional=[KEY],
        )
        trips = self._stream(self.warehouse.settings.trips, TRIPS)
        history = self.warehouse.spark.read.schema(TRIPS).parquet(
            self.warehouse.settings.trips
        )
        self._run(
            scoring.serve_latest_predictions(log, self.warehouse),
            quality.match_predictions_to_fares(
                log, trips, self.warehouse, history=history
            ),
        )

    def follow_pairs(self) -> None:
        """Update each run's metrics from the evaluation pairs streamed from --pairs."""
        self._run(
            quality.track_run_metrics(
                self._stream(self.options.pairs, EVAL_PAIRS), self.warehouse
            )
        )

    def query(self) -> DataFrame | None:
        """Run a predefined query on the tables in --data-dir; show the result or write it to a new --output path."""
        result = discover_queries()[self.options.name](
            self.warehouse.spark, self.options.data_dir
        )
        return (
            result.write.parquet(self.options.output) if self.options.output else result
        )

    def _trips(self) -> DataFrame:
        return read_source(self.warehouse.spark, self.warehouse.settings.trips, TRIPS)

    def _requests(self) -> DataFrame:
        return read_source(
            self.warehouse.spark,
            self.warehouse.settings.scoring_requests,
            SCORING_REQUESTS,
        )

    def _scoring_context(self) -> tuple:
        return self.warehouse.registry.open(), self.warehouse, self.options.run_time

    def _model(self) -> AliasedModel:
        return self.warehouse.registry.open().load_for_scoring(
            self.warehouse.settings.model_name
        )

    def _stream(self, path: str, schema: StructType) -> DataFrame:
        return read_stream(self.warehouse.spark, path, schema)

    def _run(self, *writers: DataStreamWriter) -> None:
        run_streams(self.warehouse.spark, writers, self.options.every)


def parse_options(argv: Sequence[str] | None) -> argparse.Namespace:
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings",
        help="folder with development.toml or production.toml (default: packaged)",
    )
    common.add_argument(
        "--master", help="Spark master (default: that of spark-submit, else local)"
    )
    common.add_argument(
        "--run-time",
        type=dt.datetime.fromisoformat,
        default=now,
        help="default: now, in UTC",
    )
    for name in OVERRIDABLE_SETTINGS:
        common.add_argument(f"--{name.replace('_', '-')}", help="overrides the setting")

    parser = argparse.ArgumentParser(prog="fareloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    job_parsers = {}
    for name, method in vars(Commands).items():
        if callable(method) and not name.startswith("_"):
            job_parsers[name] = subparsers.add_parser(
                name.replace("_", "-"), parents=[common], help=method.__doc__
            )
            job_parsers[name].set_defaults(command=method)
            if name.startswith("follow_"):
                job_parsers[name].add_argument(
                    "--every", help="keep running at this interval, e.g. '1 minute'"
                )
    job_parsers["continue_champion"].add_argument("--n-trees", type=int, default=10)
    job_parsers["score_mock"].add_argument("--n-trips", type=int, default=2)
    job_parsers["follow_pairs"].add_argument("--pairs", required=True)
    job_parsers["import_tables"].add_argument("--data-dir", required=True)
    job_parsers["query"].add_argument("name", choices=sorted(discover_queries()))
    job_parsers["query"].add_argument("--data-dir", required=True)
    job_parsers["query"].add_argument("--output")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_options(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    overrides = {
        name: value
        for name in OVERRIDABLE_SETTINGS
        if (value := getattr(options, name))
    }
    settings = replace(load_settings(options.settings), **overrides)
    result = options.command(
        Commands(Warehouse(build_session(options.master), settings), options)
    )
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)
