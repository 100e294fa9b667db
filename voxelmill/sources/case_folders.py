"""Decode npz files directly from dataset folders, without loading their bytes into a table.

Only the file listing is shuffled. It is range-partitioned by case into partitions of roughly equal byte size, so the
output tiles are bucketed by dataset and case. Tasks stream the files, and large files are split across tasks by slab.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from voxelmill.cluster import (
    to_qualified_uri,
    materialize,
    salted_join,
    resolve_task_file_system,
    count_task_slots,
)
from voxelmill.functions.geometry import volume
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.scalars import first_matching_name
from voxelmill.operators.groups import with_offsets
from voxelmill.sources import case_files
from voxelmill.sources.case_files import FILE, slabs_to_rows
from voxelmill.sources.folders import PagedFile, list_files, get_file_signature
from voxelmill.sources.npz import InvalidCaseFileError, Slab, case_slabs

TASK_BYTES = 128 << 20

# Each part must decompress all preceding data. With more parts, that would take longer than tiling its own slabs.
MAX_PARTS = 8

LEDGER_SCHEMA = """
    case_id bigint, dataset_name string, file_id bigint, file_path string, modified_at timestamp_ntz, size bigint,
    channels int, tiles bigint, voxels bigint, reason string"""

# Estimated cost of opening a file, in bytes, so that large numbers of small files are also spread across tasks.
_OPENING_BYTES = 16 << 10
_CHANGED = "changed_file"


def list_cases(spark: SparkSession, root: str) -> DataFrame:
    """Materialize a listing of the npz files under `root`, with the same ids as `case_files.read_case_folders`."""
    return materialize(
        list_files(spark, root, ".npz").selectExpr(*case_files.IDS_FROM_PATH, "*"),
        "listed_cases",
    )


def due_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return all listed files of each case with a file added, removed or modified since the ledger was written."""
    version_key = ["case_id", "file_id", "modified_at", "size"]
    processed = ledger.filter(~col("reason").eqNullSafe(_CHANGED))
    unmatched = (
        listing.select(version_key)
        .union(processed.select(version_key))
        .groupBy(version_key)
        .count()
        .filter("count = 1")
    )
    return salted_join(
        listing,
        unmatched.select("case_id").distinct(),
        ["case_id"],
        ["file_id"],
        "left_semi",
    )


def distribute_file_parts(listing: DataFrame) -> DataFrame:
    """Split each file into `parts` rows, one per `part`, and partition them to balance the decoding work."""
    num_parts = expr(f"int(least(greatest(ceil(size / {TASK_BYTES}), 1), {MAX_PARTS}))")
    parts = listing.withColumn("parts", num_parts).withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    cost = expr(f"size div parts + {_OPENING_BYTES}")
    total_bytes = parts.select(F.sum(cost)).first()[0] or 1
    bytes_per_task = min(
        TASK_BYTES, math.ceil(total_bytes / count_task_slots(listing.sparkSession))
    )

    # Case ids are 63-bit hashes, so their top eight bits split each dataset into evenly sized ranges.
    case_range = struct("dataset_name", shiftright("case_id", 55).alias("range_no"))
    queue = parts.withColumn("queue", lit(True))
    offsets = with_offsets(
        queue, ["queue"], case_range, ["case_id", "file_id", "part"], cost
    )
    return offsets.repartitionById(
        math.ceil(total_bytes / bytes_per_task),
        expr(f"int(offset div {bytes_per_task})"),
    ).select(parts.columns)


def decoded(root: str, listing: DataFrame) -> DataFrame:
    """Decode the listed files like `case_files.decoded`, with a validation result for each file part."""
    uri = to_qualified_uri(listing.sparkSession, root)

    def decode_part(file_part) -> Iterator[tuple]:
        return slabs_to_rows(_read_slabs(uri, file_part), file_part.modified_at)

    return map_rows(
        distribute_file_parts(listing), decode_part, case_files.DECODED_SCHEMA, FILE
    )


def verdicts_among(pieces: DataFrame) -> DataFrame:
    """Materialize each file's validation result and `tiles` and `voxels` counts. It is valid if all its parts are."""
    file_results = pieces.groupBy(*FILE).agg(
        F.max("modified_at").alias("modified_at"),
        F.max("channels").alias("channels"),
        count("z0").alias("tiles"),
        F.sum(volume()).cast("long").alias("voxels"),
        F.min("reason").alias("reason"),
    )
    return materialize(file_results, "verdicts")


def get_file_outcomes(ledger: DataFrame, pending: DataFrame) -> DataFrame:
    """Return each file's `outcome`, its sizes if it is valid, and whether this run decoded it (`decoded_now`)."""
    current = case_files.get_latest_valid_versions(ledger).select(
        "file_id", lit(True).alias("is_current")
    )
    flagged = ledger.join(current, "file_id", "left").join(
        pending.selectExpr("file_id", "true AS due"), "file_id", "left"
    )
    outcome = first_matching_name(
        rejected=isnotnull("reason"), current=col("is_current")
    ).otherwise("superseded")
    sizes = (
        when(isnull("reason"), col(name)).alias(name)
        for name in ("channels", "tiles", "voxels")
    )
    decoded_now = isnotnull("due").alias("decoded_now")
    return flagged.select(
        "file_path", *FILE, outcome.alias("outcome"), "reason", *sizes, decoded_now
    )


def _read_slabs(root_uri: str, file_part) -> Iterator[Slab]:
    """Yield the slabs of one part. Reject a file that changed since listing, as its parts may mix two versions."""
    fs, base_path = resolve_task_file_system(root_uri)
    path = f"{base_path}/{file_part.file_path}"
    try:
        with fs.open_input_file(path) as source:
            yield from case_slabs(
                PagedFile(source) if file_part.size else None,
                file_part.part,
                file_part.parts,
            )
    except FileNotFoundError as error:
        raise InvalidCaseFileError(_CHANGED) from error
    if get_file_signature(fs.get_file_info(path)) != (
        file_part.modified_at,
        file_part.size,
    ):
        raise InvalidCaseFileError(_CHANGED)
