"""DuckDB reference queries for the `sampling` jobs that involve no random sampling."""

from voxelmill.plans.common_sql import PLANS, VOXELS


def _covering_window_starts_sql(axis: str, number: int) -> str:
    stride = f"greatest(1, patch_size[{number}] // 2)"
    last_start = f"size_{axis} - d{axis}"
    return f"list_filter(range(0, {last_start}, {stride}) || [{last_start}], lambda s: s <= {axis} AND {axis} < s + d{axis})"


SLIDING_WINDOWS = f"""
    WITH sized AS (
        SELECT case_id, z, y, x, patch_size, list_sum(features) AS intensity, max(z + 1) OVER image AS size_z,
               max(y + 1) OVER image AS size_y, max(x + 1) OVER image AS size_x
        FROM {VOXELS} JOIN {PLANS} USING (dataset_name)
        WHERE plans_name = 'basePlans' AND configuration = '3d' WINDOW image AS (PARTITION BY case_id)),
    extents AS (
        SELECT *, least(patch_size[1], size_z) AS dz, least(patch_size[2], size_y) AS dy,
               least(patch_size[3], size_x) AS dx
        FROM sized),
    along_z AS (SELECT *, unnest({_covering_window_starts_sql("z", 1)})::INT AS z0 FROM extents),
    along_y AS (SELECT *, unnest({_covering_window_starts_sql("y", 2)})::INT AS y0 FROM along_z),
    along_x AS (SELECT *, unnest({_covering_window_starts_sql("x", 3)})::INT AS x0 FROM along_y)
    SELECT case_id, z0, y0, x0, dz, dy, dx, count(*) AS voxels, sum(intensity) AS intensity_sum
    FROM along_x GROUP BY ALL"""
