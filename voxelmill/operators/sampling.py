"""Deterministic uniform sampling of cases into batches, with replacement."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from voxelmill.cluster import broadcast_if_small, materialize
from voxelmill.functions.scalars import deterministic_randint
from voxelmill.operators.folds import ALL, NUMBERED_FOLDS, split_folds
from voxelmill.operators.groups import hash_bucket, with_offsets

BATCH_SIZE = 4
SPLIT_KEY = ("dataset_name", "fold", "phase")
DRAW_KEY = ("run_id", "epoch", "phase", "worker", "batch_no", "slot")


class CasePool:
    """Indexes the cases of each dataset, fold and phase so that sampling is a join on a random index.

    The cases must belong to datasets in the catalog, which bounds the number of splits.
    """

    def __init__(self, cases: DataFrame, folds: Iterable[str] = (*NUMBERED_FOLDS, ALL)):
        split_cases = (
            split_folds(cases, folds)
            .withColumnRenamed("split", "phase")
            .drop("case_fold")
        )
        indexed_cases = materialize(
            with_offsets(split_cases, SPLIT_KEY, hash_bucket("case_id"), ["case_id"]),
            "case_pool",
        )
        self._members = broadcast_if_small(indexed_cases.drop("total"))
        self._sizes = broadcast(
            indexed_cases.filter("offset = 0").selectExpr(
                *SPLIT_KEY, "total AS split_cases"
            )
        )

    def draw(self, schedule: DataFrame, num_partitions: int = 1) -> DataFrame:
        """Return one row per batch slot, with split_cases and the sampled case's columns. Empty splits yield no rows.

        `schedule` has one row per run and phase: run_id, dataset_name, fold, phase, seed, first_epoch and the
        number of `epochs`, `workers`, `batches` per worker and `slots` per batch to sample. Increase
        `num_partitions` if a small schedule explodes into a very large number of slots.
        """

        def explode_range(
            df: DataFrame, name: str, count: str, start: str = "0"
        ) -> DataFrame:
            return df.selectExpr(
                "*", f"explode(sequence({start}, {start} + int({count}) - 1)) AS {name}"
            )

        active_schedule = schedule.filter(
            "least(epochs, workers, batches, slots) > 0"
        ).join(self._sizes, list(SPLIT_KEY))
        workers = explode_range(
            explode_range(active_schedule, "epoch", "epochs", "first_epoch"),
            "worker",
            "workers",
        )
        if num_partitions > 1:
            workers = workers.repartition(num_partitions, "run_id", "epoch", "worker")
        slots = explode_range(
            explode_range(workers, "batch_no", "batches"), "slot", "slots"
        )
        draws = slots.withColumn(
            "offset", deterministic_randint("split_cases", "seed", *DRAW_KEY)
        )
        return draws.join(self._members, [*SPLIT_KEY, "offset"]).drop("offset")


def sample_batches(
    runs: DataFrame,
    cases: DataFrame,
    epochs: int,
    train_batches: int,
    val_batches: int,
    seed: int = 42,
) -> DataFrame:
    """Sample a fixed number of batches per epoch and worker for each resolved run, regardless of dataset size."""
    schedule = runs.selectExpr(
        *("run_id", "dataset_name", "fold", "workers"),
        f"stack(2, 'train', {train_batches}, 'val', {val_batches}) AS (phase, batches)",
        *(
            f"{seed} AS seed",
            "0 AS first_epoch",
            f"{epochs} AS epochs",
            f"{BATCH_SIZE} AS slots",
        ),
    )
    return CasePool(cases).draw(schedule).select(*DRAW_KEY, "split_cases", "case_id")
