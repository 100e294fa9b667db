"""Build the catalog from dataset folders, each containing a `dataset.json` and any number of plans files.

Files are parsed as variants and cast to fixed schemas. A variant preserves the JSON type of each value, so
the label `1` can be distinguished from `1.0` and `"1"`. Malformed files never fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    inline,
    isnull,
    size,
    when,
)

from voxelmill.sources.folders import files_under

DEFAULT_PLANS = "basePlans"

_IS_INVALID_PATH = "size(split(file_path, '/')) != 2"
_DESCRIPTION_SCHEMA = (
    "struct<channel_names: map<string, variant>, labels: map<string, variant>>"
)
_PLANS_SCHEMA = "struct<configurations: map<string, struct<patch_size: variant, architecture: string>>>"


def read_dataset_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all JSON files under `root` into a DataFrame with the `dataset_files` schema."""
    files = files_under(spark, root, ".json")
    return files.selectExpr(
        "file_path", "try_validate_utf8(string(content)) AS file_text", "modified_at"
    )


def get_valid_datasets(files: DataFrame) -> DataFrame:
    """Return one row per valid dataset: dataset_name, dataset_id, channels, heads and classes.

    `classes` lists a class_name and its sorted label values (`members`) for every label except background.
    """
    return (
        _parse_descriptions(files).filter("reason IS NULL").drop("file_path", "reason")
    )


def get_valid_plans(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the valid plans of `datasets`: dataset_name, plans_name, configuration, patch_size, architecture."""
    plans = (
        _parse_configurations(files)
        .filter("reason IS NULL")
        .drop("file_path", "reason")
    )
    return plans.join(datasets, "dataset_name", "left_semi")


def filter_plans_by_name(
    plans: DataFrame, plans_name: str, configuration: str
) -> DataFrame:
    """Return the plans with the given name and configuration, at most one per dataset."""
    return plans.filter(
        (col("plans_name") == plans_name) & (col("configuration") == configuration)
    )


def build_catalog(files: DataFrame) -> DataFrame:
    """Join each valid plan with its dataset's id and its channel, head and class counts."""
    datasets = get_valid_datasets(files)
    return (
        get_valid_plans(files, datasets)
        .join(datasets, "dataset_name")
        .select(
            *(
                "dataset_name",
                "dataset_id",
                "plans_name",
                "configuration",
                "patch_size",
                "architecture",
            ),
            *("channels", "heads", size("classes").alias("classes")),
        )
    )


def get_rejected_entries(files: DataFrame) -> DataFrame:
    """Return the files and configurations excluded from the catalog: file_path, configuration and reason."""
    descriptions = _parse_descriptions(files)
    valid_datasets = descriptions.filter("reason IS NULL").select(
        "dataset_name", "dataset_id"
    )
    configurations = _parse_configurations(files).join(
        valid_datasets, "dataset_name", "left"
    )
    reason = coalesce("reason", when(isnull("dataset_id"), "unusable_dataset"))
    return (
        configurations.select("file_path", "configuration", reason.alias("reason"))
        .unionByName(
            descriptions.select("file_path", "reason"), allowMissingColumns=True
        )
        .filter("reason IS NOT NULL")
    )


def explode_classes(datasets: DataFrame) -> DataFrame:
    """Return one row per class: dataset_name, class_name and members."""
    return datasets.select("dataset_name", inline("classes"))


def describe_classes(datasets: DataFrame) -> DataFrame:
    """Like `explode_classes`, but also flag regions (multiple labels) and classes that share a label with another."""
    return datasets.select("dataset_name", "classes", inline("classes")).selectExpr(
        "dataset_name",
        "class_name",
        "members",
        "size(members) > 1 AS is_region",
        "exists(classes, c -> c.class_name != class_name AND arrays_overlap(c.members, members)) AS `overlaps`",
    )


def _parse_json_files(files: DataFrame, schema: str, condition: Column) -> DataFrame:
    """Parse the files matching `condition` into the fields of `schema`, flagging whether each is valid JSON."""
    # The parser stops after the first value, so append an "end" sentinel to detect trailing content.
    parse_sql = """try_parse_json(concat('{"document":', file_text, ',"end":true}'))"""
    named_files = files.selectExpr(
        "file_path",
        "file_text",
        "regexp_extract(file_path, r'(?s)^(.*)/', 1) AS dataset_name",
        r"regexp_extract(file_path, r'([^/]*)\.json\z', 1) AS file_name",
    )
    # The explode prevents Catalyst from inlining the parse into every expression that uses its result.
    return (
        named_files.filter(condition)
        .selectExpr("*", f"explode(array({parse_sql})) AS json")
        .selectExpr(
            "file_path",
            "dataset_name",
            "file_name",
            "try_variant_get(json, '$.end') IS NOT NULL AS is_json",
            f"inline(array(try_variant_get(json, '$.document', '{schema}')))",
        )
    )


def _variant_to_int_array_sql(value: str) -> str:
    """Return SQL that casts a variant to an int array, or to null unless it is an integer or an array of integers."""
    return f"""CASE schema_of_variant({value})
                 WHEN 'BIGINT' THEN array(try_cast({value} AS int))
                 WHEN 'ARRAY<BIGINT>' THEN try_cast({value} AS array<int>) END"""


def _parse_descriptions(files: DataFrame) -> DataFrame:
    labels_sql = f"""transform(map_entries(labels), label -> named_struct(
        'class_name', label.key, 'members', sort_array(array_distinct({_variant_to_int_array_sql("label.value")}))))"""
    parsed = _parse_json_files(
        files, _DESCRIPTION_SCHEMA, col("file_name") == "dataset"
    )
    return parsed.withColumn("labels", expr(labels_sql)).selectExpr(
        "file_path",
        "dataset_name",
        "try_cast(substr(dataset_name, 8, 3) AS int) AS dataset_id",
        "size(channel_names) AS channels",
        "try_add(array_max(flatten(labels.members)), 1) AS heads",
        "filter(labels, label -> label.class_name != 'background') AS classes",
        f"""CASE
                WHEN {_IS_INVALID_PATH} THEN 'misplaced_file'
                WHEN dataset_name NOT RLIKE '(?s)^Dataset[0-9]{{3}}_.' THEN 'bad_folder_name'
                WHEN NOT is_json THEN 'invalid_json'
                WHEN (size(channel_names) > 0) IS NOT TRUE THEN 'no_channels'
                WHEN (size(labels) > 0) IS NOT TRUE THEN 'no_labels'
                WHEN forall(labels, label -> get(label.members, 0) >= 0) IS NOT TRUE THEN 'bad_label'
           END AS reason""",
    )


def _parse_configurations(files: DataFrame) -> DataFrame:
    parsed = _parse_json_files(files, _PLANS_SCHEMA, col("file_name") != "dataset")
    return (
        parsed.select(
            "*", explode_outer("configurations").alias("configuration", "plan")
        )
        .withColumn("patch_size", expr(_variant_to_int_array_sql("plan.patch_size")))
        .selectExpr(
            "file_path",
            "dataset_name",
            "file_name AS plans_name",
            "configuration",
            "patch_size",
            "plan.architecture",
            f"""CASE
                    WHEN {_IS_INVALID_PATH} THEN 'misplaced_file'
                    WHEN NOT is_json THEN 'invalid_json'
                    WHEN configuration IS NULL THEN 'no_configurations'
                    WHEN (size(patch_size) = 3 AND forall(patch_size, n -> n > 0)) IS NOT TRUE
                    THEN 'bad_patch_size'
               END AS reason""",
        )
    )
