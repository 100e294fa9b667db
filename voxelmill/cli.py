"""Command-line interface: one subcommand per job, plus `train` for a single training launch."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from voxelmill.plans import (
    checkpoints,
    datasets,
    epochs,
    evaluation,
    experiments,
    fitting,
    history,
    inference,
    launches,
    optimizer,
    releases,
    sampling,
    scores,
    studies,
)
from voxelmill.sources.catalog import DEFAULT_PLANS
from voxelmill.streaming import monitoring, segmenting
from voxelmill.training.runs import Flags, Settings

_BATCH_MODULES = (
    datasets,
    launches,
    sampling,
    experiments,
    fitting,
    studies,
    inference,
    releases,
    evaluation,
)
_REPORT_MODULES = (scores, epochs, history, checkpoints, optimizer)
_STREAM_MODULES = (monitoring, segmenting)
_MODULES = (*_BATCH_MODULES, *_REPORT_MODULES, *_STREAM_MODULES)

# Use Unix domain sockets: TCP overhead to Python workers takes about as long as the rest of a small training step.
_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}

_SCHEDULE_OPTIONS = (
    "epochs",
    "steps_per_epoch",
    "val_batches",
    "workers",
    "batch_size",
    "accumulation",
    "save_every",
)
_OPTIMIZER_OPTIONS = (
    "rate",
    "warmup_steps",
    "max_norm",
    "betas",
    "eps",
    "weight_decay",
)
_JOB_OPTIONS = {
    "out": "folder for what the job writes (default: a new one under spark.checkpoint.dir)",
    "every": 'keep the stream running and look for new files this often, such as "1 minute"',
    "packages": "folder that releases were packaged into",
    "root": "folder that holds the dataset folders",
    "settings_file": "JSON file of training settings; those that it lacks keep their defaults",
}


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return, by name, the functions that require `spark`, `data_dir` and otherwise only known job options."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if inspect.isfunction(function) and function.__module__ == module.__name__:
                required = {
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                }
                if (
                    {"spark", "data_dir"}
                    <= required
                    <= {"spark", "data_dir", *_JOB_OPTIONS}
                ):
                    jobs[name] = function
    return jobs


def build_job_parser(
    program: str, description: str, jobs_by_name: dict[str, Callable]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        command = _add_command(subparsers, name, job)
        if job is _train:
            _add_training_options(command)
            continue
        for parameter in inspect.signature(job).parameters.values():
            if help_text := _JOB_OPTIONS.get(parameter.name):
                command.add_argument(
                    _to_cli_flag(parameter.name),
                    required=parameter.default is parameter.empty,
                    help=help_text,
                )
            elif parameter.name == "save_probabilities":
                command.add_argument(
                    _to_cli_flag(parameter.name),
                    action="store_true",
                    help="export the scores as well",
                )
    return parser


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name, help=description.split("\n\n")[0], description=description
    )
    command.set_defaults(job=job)
    command.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        help="folder of input tables, or of a training",
    )
    command.add_argument(
        "--result",
        help="new folder to write the job's result to as Parquet (default: show it)",
    )
    command.add_argument(
        "--master",
        help="Spark master URL (default: that of spark-submit, or this machine)",
    )
    return command


def _add_training_options(command: argparse.ArgumentParser) -> None:
    def add_option(name: str, **kwargs) -> None:
        command.add_argument(_to_cli_flag(name), **kwargs)

    command.add_argument("dataset", help="name or id")
    command.add_argument("configuration")
    command.add_argument("fold", help="0 to 4, or all")
    add_option(
        "out", required=True, help="folder for the log, checkpoints and segmentations"
    )
    add_option("plans_name", default=DEFAULT_PLANS)
    add_option(
        "use_compressed",
        action="store_true",
        help="read case_files instead of unpacked tiles",
    )
    add_option("disable_checkpointing", action="store_true")
    add_option(
        "continue_training",
        action="store_true",
        help="go on from the final, latest or best checkpoint",
    )
    add_option(
        "validation_only",
        action="store_true",
        help="validate the final checkpoint without training",
    )
    add_option("pretrained_tag", help="start from the weights of this checkpoint")
    add_option(
        "pretrained_from",
        help="start from a checkpoint, by default final, in this output folder of another run",
    )
    add_option(
        "pretrained_run",
        type=int,
        help="the id of that run, if the folder holds several",
    )
    add_option(
        "launch_id",
        help="a name for this launch; repeated with it, the command goes on where it stopped",
    )
    add_option(
        "val_best", action="store_true", help="validate with the best checkpoint"
    )
    add_option(
        "save_probabilities", action="store_true", help="export the scores as well"
    )
    add_option(
        "settings_file",
        help=_JOB_OPTIONS["settings_file"] + "; the options below override it",
    )
    defaults = asdict(Settings()) | asdict(Settings().optimizer)
    for name in (*_SCHEDULE_OPTIONS, *_OPTIMIZER_OPTIONS):
        type_kwargs = (
            {"type": float, "nargs": 2}
            if name == "betas"
            else {"type": type(defaults[name])}
        )
        add_option(name, **type_kwargs, help=f"(default: {defaults[name]})")


def _train(
    spark: SparkSession,
    disable_checkpointing: bool,
    settings_file: str | None,
    **options,
) -> DataFrame:
    """Train, resume or validate one dataset, configuration and fold."""

    def pop_overrides(names: Sequence[str]) -> dict:
        return {
            name: value for name in names if (value := options.pop(name)) is not None
        }

    settings = Settings().updated_from(settings_file) if settings_file else Settings()
    settings = settings.updated(
        pop_overrides([*_SCHEDULE_OPTIONS, *_OPTIMIZER_OPTIONS])
    )
    if disable_checkpointing:
        settings = settings.updated({"checkpointing": False})
    flags = Flags(**pop_overrides([field.name for field in fields(Flags)]))
    return experiments.train_one(spark, settings=settings, flags=flags, **options)


def _get_or_create_session(master: str | None) -> SparkSession:
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("voxelmill").config(map=_SESSION_CONF)
    return (builder.master(master) if master else builder).getOrCreate()


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_job_parser(
        "voxelmill",
        "Image segmentation work as Spark jobs.",
        {"train": _train} | discover_jobs(),
    )
    options = vars(parser.parse_args(argv))
    job, result_path, master = (
        options.pop(name) for name in ("job", "result", "master")
    )
    result = job(_get_or_create_session(master), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)
