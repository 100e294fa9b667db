"""The optimizer as jobs over tables of gradients and parameters: average, clip, then update.

State is spread by run and parameter, so neither a model nor its gradient has to fit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from voxelmill.cluster import broadcast_if_small, materialize, salted_join
from voxelmill.functions.scalars import finite_or_null, is_finite
from voxelmill.operators import checkpoints
from voxelmill.operators.groups import with_group_aggregates, with_offsets

STEP_KEY = ("run_id", "step")
PARAM_KEY = ("run_id", "param_no")
STEPS_PER_PASS = 4096


@dataclass(frozen=True)
class AdamW:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019), linear warm-up and norm clipping.

    The formulas take columns as well as NumPy arrays, so the table jobs and the trainer share them.
    """

    rate: float = 2e-4
    warmup_steps: int = 100
    max_norm: float = 0.3
    betas: tuple[float, float] = (0.9, 0.999)
    eps: float = 1e-8
    weight_decay: float = 0.0

    def rate_at(self, step):
        """The learning rate of an update, counted from 1."""
        progress = step / max(self.warmup_steps, 1)
        return self.rate * (
            least(progress, lit(1.0))
            if isinstance(step, Column)
            else min(progress, 1.0)
        )

    def update(self, weight, m, v, grad, step) -> tuple:
        """The change of the weight and the two new moments, for a gradient that is already clipped."""
        beta1, beta2 = self.betas
        m = m * beta1 + grad * (1 - beta1)
        v = v * beta2 + grad * grad * (1 - beta2)
        direction = (m / (1 - beta1**step)) / (
            (v / (1 - beta2**step)) ** 0.5 + self.eps
        )
        return -self.rate_at(step) * (direction + weight * self.weight_decay), m, v


def average_gradients(gradients: DataFrame) -> DataFrame:
    """The mean of each parameter's finite reports per step. A missing report does not count as zero."""
    value = finite_or_null("grad").cast("double")
    return (
        gradients.distinct()
        .groupBy(*STEP_KEY, "param_no")
        .agg(
            count(value).alias("reports"),
            count_if(value.isNull()).alias("skipped"),
            avg(value).alias("grad"),
        )
    )


def clip_gradients(means: DataFrame, max_norm: float = AdamW.max_norm) -> DataFrame:
    """Mean gradients, with each step's scaled down as a whole to an L2 norm of at most `max_norm`."""
    normed = with_group_aggregates(
        means.filter("grad IS NOT NULL"),
        STEP_KEY,
        "param_no",
        norm=expr("sqrt(sum(grad * grad))"),
    )
    clipped = col("norm") > max_norm
    scale = when(clipped, max_norm / col("norm")).otherwise(1.0)
    return normed.select(
        *STEP_KEY,
        "param_no",
        (col("grad") * scale).alias("grad"),
        "norm",
        clipped.alias("clipped"),
    )


def clipping_report(means: DataFrame, max_norm: float = AdamW.max_norm) -> DataFrame:
    """Per run, from its mean gradients: how often and how hard clipping bites, and the reports not finite.

    `mean_scale` is the factor that clipping applies to an average step. Far below 1, the limit rather than
    the gradient decides how much each step counts.
    """
    steps = means.groupBy(*STEP_KEY).agg(
        expr("sqrt(sum(grad * grad))").alias("norm"), F.sum("skipped").alias("skipped")
    )
    clipped = col("norm") > max_norm
    return steps.groupBy("run_id").agg(
        count("norm").alias("steps"),
        count_if(clipped).alias("clipped_steps"),
        avg("norm").alias("mean_norm"),
        F.max("norm").alias("max_norm"),
        avg(when(clipped, max_norm / col("norm")).when(~clipped, 1.0)).alias(
            "mean_scale"
        ),
        F.sum("skipped").alias("bad_reports"),
        expr("min(IF(skipped > 0, step, NULL))").alias("first_bad_step"),
    )


def load_optimizer_state(starts: DataFrame, params: DataFrame) -> DataFrame:
    """The run_id, param_no, weight, m and v of `starts`, which holds at most one save per run."""
    return (
        checkpoints.deduplicate_params(params)
        .join(starts, "checkpoint_id")
        .select(*PARAM_KEY, *checkpoints.STATE_COLUMNS)
    )


def pending_steps(gradients: DataFrame, starts: DataFrame) -> DataFrame:
    """The run_id and step of each step with a finite report that its run's start does not include yet."""
    reported = gradients.filter(is_finite("grad")).select(*STEP_KEY).distinct()
    started = salted_join(
        reported,
        starts.selectExpr("run_id", "step AS steps_done"),
        ["run_id"],
        ["step"],
        "left",
    )
    return started.filter("step > coalesce(steps_done, 0)").select(*STEP_KEY)


def _get_clipped_gradients(
    gradients: DataFrame, steps: DataFrame, optimizer: AdamW
) -> DataFrame:
    # If it is a broadcast, Catalyst moves this join down to the scan, and no other step is shuffled.
    means = average_gradients(gradients).join(
        broadcast_if_small(steps), list(STEP_KEY), "left_semi"
    )
    return clip_gradients(means, optimizer.max_norm).select(
        *STEP_KEY, "param_no", "grad"
    )


def _join_on_run(rows: DataFrame, per_run: DataFrame, how: str = "inner") -> DataFrame:
    return salted_join(rows, per_run, ["run_id"], ["param_no"], how)


def _max_or_zero(name: str) -> Column:
    return coalesce(F.max(name), lit(0.0)).alias(name)


def apply_next_step(
    state: DataFrame,
    gradients: DataFrame,
    pending: DataFrame,
    optimizer: AdamW = AdamW(),
) -> DataFrame:
    """Apply each run's first pending step. A parameter that lacks a gradient or a state takes zeros."""
    next_steps = materialize(
        pending.groupBy("run_id").agg(F.min("step").alias("step")), "next_steps"
    )
    paired = (
        _join_on_run(state, next_steps)
        .unionByName(
            _get_clipped_gradients(gradients, next_steps, optimizer),
            allowMissingColumns=True,
        )
        .groupBy(*PARAM_KEY, "step")
        .agg(*map(_max_or_zero, (*checkpoints.STATE_COLUMNS, "grad")))
    )
    delta, m, v = optimizer.update(
        *map(col, (*checkpoints.STATE_COLUMNS, "grad", "step"))
    )
    return paired.select(
        *PARAM_KEY,
        "step",
        optimizer.rate_at(col("step")).alias("rate"),
        delta.alias("delta"),
        (col("weight") + delta).alias("weight"),
        m.alias("m"),
        v.alias("v"),
    )


def replay_steps(
    state: DataFrame,
    gradients: DataFrame,
    pending: DataFrame,
    optimizer: AdamW = AdamW(),
    steps_per_pass: int = STEPS_PER_PASS,
) -> DataFrame:
    """Apply all pending steps in order. Adds their number, the last one and each weight's total change.

    Parameters are independent once gradients are clipped, so each folds its own steps. A pass takes a
    bounded number of steps per run, and a longer backlog takes more passes.
    """
    numbered = with_offsets(
        pending, ["run_id"], expr(f"step div {steps_per_pass}"), ["step"]
    )
    passes = numbered.groupBy(
        "run_id", expr(f"offset div {steps_per_pass}").alias("pass_no"), "total"
    )
    passes = materialize(
        passes.agg(sort_array(collect_list("step")).alias("steps")), "replay_passes"
    )
    all_steps = passes.selectExpr("run_id", "explode(steps) AS step")
    grads = materialize(
        _get_clipped_gradients(gradients, all_steps, optimizer), "clipped_gradients"
    )
    last_pass = passes.select(F.max("pass_no")).first()[0] or 0

    # A parameter first reported in a later pass is all zeros until then, and zero gradients keep it so.
    state = _join_on_run(state, passes.filter("pass_no = 0"), "left_semi").withColumn(
        "delta", lit(0.0)
    )
    for pass_no in range(last_pass + 1):
        if pass_no:
            state = materialize(state, "replayed_state")
        state = _replay_pass(
            state, grads, passes.filter(col("pass_no") == pass_no), optimizer
        )
    endings = passes.groupBy("run_id", col("total").alias("steps")).agg(
        F.max(array_max("steps")).alias("step")
    )
    return _join_on_run(state, endings).select(
        *PARAM_KEY, "steps", "step", "delta", *checkpoints.STATE_COLUMNS
    )


def _replay_pass(
    state: DataFrame, grads: DataFrame, due: DataFrame, optimizer: AdamW
) -> DataFrame:
    fields = ("delta", *checkpoints.STATE_COLUMNS)

    def take_step(old: Column, report: Column) -> Column:
        delta, m, v = optimizer.update(
            old["weight"], old["m"], old["v"], report["grad"], report["step"]
        )
        new = (old["delta"] + delta, old["weight"] + delta, m, v)
        return struct(*(value.alias(name) for name, value in zip(fields, new)))

    bounds = due.selectExpr(
        "run_id", "array_min(steps) AS first_step", "array_max(steps) AS last_step"
    )
    reported = _join_on_run(grads, bounds).filter(
        "step BETWEEN first_step AND last_step"
    )
    params = (
        state.unionByName(
            reported.select(*PARAM_KEY, struct("step", "grad").alias("report")),
            allowMissingColumns=True,
        )
        .groupBy(*PARAM_KEY)
        .agg(*map(_max_or_zero, fields), collect_list("report").alias("reports"))
    )
    unreported = "transform(array_except(steps, reports.step), s -> struct(s AS step, 0D AS grad))"
    every_step = expr(f"coalesce(sort_array(concat(reports, {unreported})), reports)")
    folded = aggregate(every_step, struct(*fields), take_step)
    return _join_on_run(params, due, "left").select(*PARAM_KEY, inline(array(folded)))
