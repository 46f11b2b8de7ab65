"""Run a batch job from the command line. Its options are the parameters of the job's function."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tillwise.models.feature_lists import STANDARD_ROLES
from tillwise.models.prices import FeatureRoles
from tillwise.operators.boosting import BoostingPlan, BoostingSettings
from tillwise.operators.kmeans import KMeansSettings
from tillwise.plans import (
    enrichment,
    evaluation,
    ingest,
    prediction,
    refresh,
    segmentation,
    training,
    tuning,
)

JOBS = (
    ingest.load_visit_files,
    ingest.validate_visits,
    enrichment.build_profiles,
    enrichment.profile_visit_files,
    enrichment.export_blind_profiles,
    segmentation.train_segments,
    segmentation.refine_segments,
    segmentation.assign_segments,
    segmentation.build_modelling_table,
    training.train_price_models,
    training.train_workflow,
    tuning.select_price_features,
    tuning.tune_price_models,
    tuning.tuned_release,
    prediction.predict_workflow,
    prediction.predict_visit_files,
    prediction.retrain_and_publish,
    evaluation.evaluate_price_models,
    evaluation.promote_challenger,
    evaluation.train_and_promote,
    evaluation.backtest_release,
    refresh.merge_visit_feed,
    refresh.refresh_profiles,
    refresh.refresh_predictions,
)


def _roles(text: str) -> FeatureRoles:
    if text == "standard":
        return STANDARD_ROLES
    return {int(segment): roles for segment, roles in json.loads(text).items()}


def _build_settings_option(settings_cls: type, per_segment: bool = False) -> dict:
    expected_format = f"a JSON object with some of: {', '.join(field.name for field in fields(settings_cls))}"
    expected_format += (
        "; or one such object for each segment number" if per_segment else ""
    )

    def parse(text: str):
        try:
            overrides = dict(json.loads(text))
            if per_segment and overrides and all(map(str.isdecimal, overrides)):
                return {
                    int(segment): settings_cls(**settings)
                    for segment, settings in overrides.items()
                }
            return settings_cls(**overrides)
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(f"expected {expected_format}") from error

    return {"type": parse, "help": expected_format}


# argparse options for job parameters that are not free-form strings.
_OPTIONS = {
    "segments": {"type": int, "help": "number of segments"},
    "only_segments": {"type": int, "nargs": "+", "help": "the segments to train"},
    "version": {
        "type": int,
        "help": "version of the price models; by default those in service",
    },
    "champion": {"type": int, "help": "version in use"},
    "challenger": {"type": int, "help": "version that may replace it"},
    "every_model": {
        "action": "store_true",
        "help": "score each visit with every segment's model",
    },
    "roles": {
        "type": _roles,
        "help": """'standard', or JSON such as {"0": {"id_marca": "cat", "edad": "impute"}}""",
    },
    "cutoff_day": {"type": int, "help": "the last day to train on"},
    "input_format": {"choices": ("parquet", "csv")},
    "output_format": {"choices": ("parquet", "csv")},
}
_SETTINGS = {
    KMeansSettings: _build_settings_option(KMeansSettings),
    BoostingSettings: _build_settings_option(BoostingSettings),
    BoostingPlan: _build_settings_option(BoostingSettings, per_segment=True),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            flag = f"--{name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            argument_kwargs = _OPTIONS.get(name) or _SETTINGS.get(
                parameter.annotation, {}
            )
            subparser.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **argument_kwargs
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result = job(
        SparkSession.builder.appName(f"tillwise {job.__name__}").getOrCreate(),
        **options,
    )
    if isinstance(result, prediction.Publication):
        print(result.location)


if __name__ == "__main__":
    main()
