"""Command-line interface: ``python -m keyloom COMMAND ...``.

Each command maps to a job in ``plans``. The job's positional parameters become arguments, its
keyword-only parameters become options, and its docstring becomes the help text.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from keyloom.plans import (
    classification,
    exchange,
    feature_steps,
    features,
    file_tools,
    modeling,
    training_sets,
    validation,
)
from keyloom.session import get_session
from keyloom.storage import checkpoint

JOBS = (
    classification.classify_keyword_files,
    classification.classify_with_side_files,
    classification.classify_delivery,
    features.extract_features,
    modeling.train_files,
    modeling.train_binary_files,
    modeling.classify_target,
    modeling.update_model,
    modeling.predict_files,
    modeling.merge_result_files,
    feature_steps.tokenize_keywords,
    feature_steps.tokenize_titles,
    feature_steps.rekey_files,
    feature_steps.vectorize_tokens,
    feature_steps.fit_idf_dictionary,
    feature_steps.vectorize_by_idf,
    feature_steps.subtract_dictionary,
    feature_steps.fit_users,
    feature_steps.vectorize_users,
    feature_steps.merge_blocks,
    training_sets.profile_files,
    training_sets.split_unlabeled_files,
    training_sets.split_holdout_files,
    training_sets.fit_lift_files,
    training_sets.reweight_files,
    training_sets.select_feature_files,
    training_sets.pseudo_label_files,
    training_sets.self_train_files,
    exchange.split_keyword_files,
    exchange.import_titles,
    exchange.import_users,
    exchange.import_examples,
    exchange.export_examples,
    exchange.import_model,
    exchange.export_model,
    file_tools.number_files,
    file_tools.audit_files,
    file_tools.compact_files,
    file_tools.export_libsvm,
)

# Jobs that return only a small summary, which is printed to stdout.
REPORTS = (
    classification.top_terms,
    validation.validate_files,
    modeling.evaluate_files,
    modeling.count_active_features,
    file_tools.count_lines,
    file_tools.buyer_coverage,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("keyloom").setLevel(logging.INFO)
    job = arguments.pop("job")
    result = job(get_session(), **_merge_training_settings(job, arguments))
    if job in REPORTS:
        report_df = checkpoint(result)
        report_df.show(report_df.count(), truncate=False)
    elif isinstance(result, tuple):
        for name, value in result._asdict().items():
            if not isinstance(value, DataFrame):
                print(f"{name}: {value}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "keyloom", description="Short-text classification on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in (*JOBS, *REPORTS):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    parameter.name, **_argparse_type_kwargs(parameter.annotation)
                )
            elif parameter.name == "settings":
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    flag = "--" + name.replace("_", "-")
    help_text = None if default is None or annotation is bool else f"default: {default}"
    parser.add_argument(
        flag, default=default, help=help_text, **_argparse_type_kwargs(annotation)
    )


def _argparse_type_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing a value of the annotated type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is list:
        return {"type": type_args[0], "nargs": "+"}
    return _argparse_type_kwargs(type_args[0]) if type_args else {"type": annotation}


def _merge_training_settings(job: Callable, arguments: dict) -> dict:
    """Return the arguments with the training options merged into the job's ``settings``."""
    parameter = inspect.signature(job).parameters.get("settings")
    if parameter is None:
        return arguments
    overrides = {
        name: arguments[name] for name in dataclasses.asdict(parameter.default)
    }
    other_args = {
        name: value for name, value in arguments.items() if name not in overrides
    }
    return other_args | {
        "settings": dataclasses.replace(parameter.default, **overrides)
    }
