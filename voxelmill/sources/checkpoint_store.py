"""Checkpoint sources and sinks: tables with one row per parameter, or the library's own block store."""

from __future__ import annotations

import threading
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, size, when

from voxelmill.cluster import (
    PARQUET_OPTIONS,
    to_qualified_uri,
    resolve_hadoop_path,
    materialize,
    remove_scratch_folder,
    salted_join,
)
from voxelmill.functions.kernels import create_local_df
from voxelmill.functions.scalars import all_finite
from voxelmill.operators import checkpoints
from voxelmill.operators.checkpoints import STATE_COLUMNS
from voxelmill.sources.blocks import (
    BLOCK_KEY,
    block_schema,
    to_blocks,
    to_params,
    with_location,
)
from voxelmill.sources.schemas import SCHEMAS
from voxelmill.sources.store import TableStore

SAVE_SCHEMA = f"""
    {SCHEMAS["checkpoint_saves"]}, ema_fg_dice double, best_ema double, generation bigint, drops_latest boolean"""

# Each stored block records its count of finite parameters, so a checkpoint can be validated without reading them.
_STORED_SCHEMA = f"{block_schema()}, sound_params int"
_WRITE_OPTIONS = PARQUET_OPTIONS | {
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.max": 8,
}

# Block folders written by this process, keyed by store. No other folder is ever deleted.
_own_folders: dict[str, set[str]] = defaultdict(set)
_cleanup_lock = threading.Lock()


class Checkpoints(ABC):
    """Interface to saved training states. `saves` lists them, and the other methods take rows from that list."""

    @abstractmethod
    def saves(self) -> DataFrame:
        """Return the available checkpoints."""

    @abstractmethod
    def whole(self, saves: DataFrame) -> DataFrame:
        """Return the complete saves: those with exactly the parameters 0 to param_count - 1, all finite."""

    @abstractmethod
    def blocks(
        self, saves: DataFrame, value_columns: Sequence[str] = STATE_COLUMNS
    ) -> DataFrame:
        """Return the blocks of the given saves. The result may contain duplicates."""

    def located(self, saves: DataFrame) -> DataFrame:
        """Return the saves with the `LOCATION` from which tasks can read their weights."""
        return with_location(
            saves, materialize(self.blocks(saves, ["weight"]), "weights")
        )


class TableCheckpoints(Checkpoints):
    """Read-only checkpoints backed by tables with the `checkpoint_saves` and `checkpoint_params` schemas."""

    def __init__(self, saves: DataFrame, params: DataFrame):
        self._saves, self._params = saves, params

    def saves(self) -> DataFrame:
        return self._saves

    def whole(self, saves: DataFrame) -> DataFrame:
        return (
            checkpoints.with_completeness(saves, self._params)
            .filter("whole")
            .drop("whole")
        )

    def blocks(
        self, saves: DataFrame, value_columns: Sequence[str] = STATE_COLUMNS
    ) -> DataFrame:
        return to_blocks(
            _filter_by_checkpoints(self._params, saves, "param_no"), value_columns
        )


class CheckpointStore(Checkpoints):
    """Block folders plus a manifest, to which a save is committed only after all its blocks are written.

    A save supersedes the previous one with the same run and tag, and one with `drops_latest` also drops the run's
    latest. The manifest keeps every entry, but the blocks of inactive saves are garbage-collected after each write,
    so consume a DataFrame of blocks before the next write. Only folders written by this process are deleted; see
    `unused_folders` for the rest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._list = TableStore(spark, f"{path}/saves", SAVE_SCHEMA)
        self._root = f"{path}/blocks"
        self._own = _own_folders[to_qualified_uri(spark, self._root)]

    def write(self, saves: DataFrame, blocks: DataFrame) -> None:
        """Write states without validation.

        The manifest is committed last, so an interrupted write leaves each tag at its previous save.
        """
        folder = self._write_folder(blocks)
        try:
            self._list.write(saves)
        finally:
            with _cleanup_lock:
                self._own.add(folder)
                self._free()

    def save(self, saves: DataFrame, params: DataFrame) -> DataFrame:
        """Save the complete checkpoints that are not yet in the manifest, and return those rejected as incomplete.

        Those that remain active are written last, so an interruption leaves each tag at an earlier complete save.
        """
        new_saves = saves.join(self.history(), "checkpoint_id", "left_anti")
        checked = materialize(
            checkpoints.with_completeness(new_saves, params), "checked_saves"
        )
        complete = checked.filter("whole").to(self._list.schema)
        source = TableCheckpoints(saves, params)
        active = materialize(checkpoints.get_active_saves(complete), "staying_saves")
        for batch in (complete.join(active, "checkpoint_id", "left_anti"), active):
            self.write(batch, source.blocks(checkpoints.get_active_saves(batch)))
        return checked.filter("NOT whole").drop("whole")

    def exists(self) -> bool:
        """Return whether anything has been saved."""
        return self._list.exists()

    def history(self) -> DataFrame:
        """Return every save ever committed to the manifest."""
        return self._list.read()

    def saves(self) -> DataFrame:
        """Return the latest save for each run and tag, unless it has since been dropped."""
        return checkpoints.get_active_saves(self.history())

    def whole(self, saves: DataFrame) -> DataFrame:
        sizes = (
            self._scan()
            .select(*BLOCK_KEY, "sound_params")
            .distinct()
            .groupBy("checkpoint_id")
        )
        sizes = sizes.agg(
            F.sum("sound_params").alias("param_count"),
            expr(
                "min(sound_params) > 0 AND max(first_param + sound_params) = sum(sound_params)"
            ).alias("whole"),
        )
        return saves.join(
            sizes.filter("whole"), ["checkpoint_id", "param_count"], "left_semi"
        ).select(saves.columns)

    def blocks(
        self, saves: DataFrame, value_columns: Sequence[str] = STATE_COLUMNS
    ) -> DataFrame:
        return _filter_by_checkpoints(
            self._scan().select(*BLOCK_KEY, *value_columns), saves, "first_param"
        )

    def located(self, saves: DataFrame) -> DataFrame:
        return (
            with_location(saves, self._scan())
            if self._folders()
            else super().located(saves)
        )

    def stored_blocks(self) -> DataFrame:
        """Return all stored blocks, deduplicated, including those of checkpoints that cannot be loaded."""
        return self._scan().drop("sound_params").dropDuplicates(list(BLOCK_KEY))

    def params(self) -> DataFrame:
        """Return one row per parameter of the active saves."""
        return to_params(self.blocks(self.saves()).dropDuplicates(list(BLOCK_KEY)))

    def load(self) -> DataFrame:
        """Return one row per run, tag and parameter of the active saves."""
        return salted_join(
            to_params(self.stored_blocks()),
            self.saves(),
            ["checkpoint_id"],
            ["param_no"],
        )

    def unused_folders(self) -> list[str]:
        """Return orphaned folders left by other processes. They are safe to delete while no job is writing here."""
        active_folders = {
            folder for folder, is_active in self._usage(self._folders()) if is_active
        }
        return [
            f"{self._root}/{folder}"
            for folder in self._folders()
            if folder not in active_folders
        ]

    def _write_folder(self, blocks: DataFrame) -> str:
        folder = uuid.uuid4().hex
        valid_count = when(
            all_finite("weight") & all_finite("m") & all_finite("v"), size("weight")
        ).otherwise(0)
        output_df = blocks.select(
            *BLOCK_KEY, *STATE_COLUMNS, valid_count.alias("sound_params")
        )
        try:
            output_df.write.options(**_WRITE_OPTIONS).parquet(f"{self._root}/{folder}")
        except BaseException:
            remove_scratch_folder(self._spark, f"{self._root}/{folder}")
            raise
        return folder

    def _free(self) -> None:
        """Delete this process's stale folders, after compacting any active saves in them into a new folder."""
        folders = sorted(self._own)
        usage = self._usage(folders)
        stale = [
            folder
            for folder in folders
            if (folder, False) in usage or (folder, True) not in usage
        ]
        if to_compact := [folder for folder in stale if (folder, True) in usage]:
            self._own.add(
                self._write_folder(
                    _filter_by_checkpoints(
                        self._scan(to_compact), self.saves(), "first_param"
                    )
                )
            )
        for folder in stale:
            self._own.remove(folder)
            remove_scratch_folder(self._spark, f"{self._root}/{folder}")

    def _usage(self, folders: list[str]) -> set[tuple[str, bool]]:
        """Return (folder, is_active) pairs. A folder with blocks of both active and inactive saves appears twice."""
        if not (folders := sorted(set(folders) & set(self._folders()))):
            return set()
        stored = self._scan(folders).selectExpr(
            "split_part(_metadata.file_path, '/', -2) AS folder", "checkpoint_id"
        )
        joined = salted_join(
            stored,
            self.saves().select("checkpoint_id", "tag"),
            ["checkpoint_id"],
            ["folder"],
            "left",
        )
        return set(
            map(tuple, joined.select("folder", isnotnull("tag")).distinct().collect())
        )

    def _folders(self) -> list[str]:
        fs, root = resolve_hadoop_path(self._spark, self._root)
        return (
            sorted(folder.getPath().getName() for folder in fs.listStatus(root))
            if fs.exists(root)
            else []
        )

    def _scan(self, folders: Sequence[str] = ()) -> DataFrame:
        if not (folders := folders or self._folders()):
            return create_local_df(self._spark, [], _STORED_SCHEMA)
        return self._spark.read.schema(_STORED_SCHEMA).parquet(
            *(f"{self._root}/{folder}" for folder in folders)
        )


class LayeredCheckpointStore(Checkpoints):
    """A store overlaid on inherited checkpoints. Its own saves supersede or drop inherited ones by run and tag."""

    def __init__(self, store: CheckpointStore, inherited: Checkpoints):
        self._own, self._inherited = store, inherited

    def saves(self) -> DataFrame:
        superseded = self._own.history().select(
            "run_id", checkpoints.explode_superseded_tags().alias("tag")
        )
        inherited_saves = self._inherited.saves().join(
            superseded.distinct(), ["run_id", "tag"], "left_anti"
        )
        return self._own.saves().unionByName(inherited_saves, allowMissingColumns=True)

    def whole(self, saves: DataFrame) -> DataFrame:
        return self._own.whole(saves).unionByName(self._inherited.whole(saves))

    def blocks(
        self, saves: DataFrame, value_columns: Sequence[str] = STATE_COLUMNS
    ) -> DataFrame:
        return self._own.blocks(saves, value_columns).unionByName(
            self._inherited.blocks(saves, value_columns)
        )


def _filter_by_checkpoints(
    df: DataFrame, saves: DataFrame, spread_by: str
) -> DataFrame:
    return salted_join(
        df, saves.select("checkpoint_id"), ["checkpoint_id"], [spread_by], "left_semi"
    )
