"""Five-fold cross-validation, split at the case level."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, inline, lit, when

from voxelmill.functions.scalars import try_parse_int
from voxelmill.operators.tiles import TILE_KEY, prepare_model_tiles
from voxelmill.sources.catalog import explode_classes

FOLD_COUNT = 5
FOLD_SEED = 42
ALL = "all"
NUMBERED_FOLDS = tuple(str(fold) for fold in range(FOLD_COUNT))


def case_fold() -> Column:
    """Return a case's validation fold. It depends only on case_id, so assignments are stable as a dataset grows."""
    digest = f"md5(concat('{FOLD_SEED}:', case_id))"
    return expr(f"int(bigint(conv(substr({digest}, 1, 8), 16, 10)) % {FOLD_COUNT})")


def parse_fold(fold: int | str) -> str:
    """Normalize a fold argument to `all` or a single digit, raising ValueError if it is invalid."""
    text = str(fold)
    if text == ALL:
        return ALL
    if re.fullmatch(r" *[+-]?[0-9]+ *", text) and 0 <= int(text) < FOLD_COUNT:
        return str(int(text))
    raise ValueError(f"fold must be 0 to {FOLD_COUNT - 1} or {ALL!r}, not {fold!r}")


def parse_fold_column(col_name: str) -> Column:
    """Normalize a column like `parse_fold`, returning null for an invalid fold."""
    fold_no = try_parse_int(col_name)
    return when(col(col_name) == ALL, ALL).when(
        fold_no.between(0, FOLD_COUNT - 1), fold_no.cast("string")
    )


def is_validation_case() -> Column:
    """Return whether a case is in the validation split of the row's `fold`, based on its `case_fold`."""
    return expr(f"fold IN ('{ALL}', string(case_fold))")


def split_folds(
    cases: DataFrame, folds: Iterable[int | str] = (*NUMBERED_FOLDS, ALL)
) -> DataFrame:
    """Explode cases by fold, adding case_fold, fold and split (`train` or `val`). Fold `all` yields both splits."""
    fold_names = lit(sorted({parse_fold(fold) for fold in folds})).cast("array<string>")
    splits = f"IF(fold = '{ALL}', array('train', 'val'), array(IF(fold = string(case_fold), 'val', 'train')))"
    return (
        cases.withColumn("case_fold", case_fold())
        .withColumn("fold", explode(fold_names))
        .withColumn("split", explode(expr(splits)))
    )


def class_balance(tiles: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count each class's validation cases, valid validation voxels and training cases, per dataset and fold."""
    histogram = """transform(filter(array_distinct(seg), l -> l >= 0),
                             l -> named_struct('label', l, 'voxels', size(seg) - size(array_remove(seg, l))))"""
    classes = explode_classes(datasets)
    per_case = (
        prepare_model_tiles(tiles, datasets)
        .select("dataset_name", *TILE_KEY, inline(expr(histogram)))
        .distinct()
        .join(classes, "dataset_name")
        .groupBy("dataset_name", "class_name", "case_id")
        .agg(
            F.sum("voxels").alias("voxels"),
            expr("sum(IF(array_contains(members, label), voxels, 0))").alias(
                "class_voxels"
            ),
        )
    )
    per_case_and_fold = (
        per_case.withColumn("case_fold", case_fold())
        .withColumn("fold", explode(lit(list(range(FOLD_COUNT)))))
        .withColumn("inside", expr("fold = case_fold"))
    )
    return per_case_and_fold.groupBy("dataset_name", "fold", "class_name").agg(
        count_if("inside").alias("cases"),
        expr("count_if(inside AND class_voxels > 0)").alias("class_cases"),
        expr("sum(IF(inside, class_voxels, 0))").alias("class_voxels"),
        expr("sum(IF(inside, class_voxels, 0)) / sum(IF(inside, voxels, NULL))").alias(
            "share"
        ),
        expr("count_if(NOT inside AND class_voxels > 0)").alias("train_class_cases"),
    )
