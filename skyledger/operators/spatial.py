"""Distance joins implemented as equi-joins on a spatial grid.

The grid consists of cubes in Earth-centred coordinates. A chord is never longer than its arc, so two points within
a radius on the surface are also within that radius along every axis. One side of a join is assigned to its own cell
and the other is replicated to every cell within its radius, so each nearby pair is matched exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    collect_list,
    explode,
    floor,
    get,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from skyledger.functions.geo import (
    GLOBAL_BBOX,
    to_cartesian_km,
    great_circle_km,
    row_point,
)
from skyledger.operators.reuse import with_column_no_pushdown

_SAFETY_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class Grid:
    """A grid over ``axes``, each a coordinate and a search radius: the maximum difference between matching rows.

    Cells are ``radii_per_cell`` radii wide. Wider cells replicate fewer rows but produce more candidate pairs.
    """

    axes: Sequence[tuple[Column, float]]
    radii_per_cell: float

    @classmethod
    def on_earth(
        cls, radius_km: float, radii_per_cell: float, *extra_axes: tuple[Column, float]
    ) -> Grid:
        """Create a grid for matching rows whose ``latitude`` and ``longitude`` are within ``radius_km``."""
        return cls(
            [
                *((axis, radius_km) for axis in to_cartesian_km(row_point())),
                *extra_axes,
            ],
            radii_per_cell,
        )

    @property
    def cell(self) -> list[str]:
        """The names of the cell index columns, one per axis."""
        return [f"_cell{axis}" for axis in range(len(self.axes))]

    def own_cell(self, df: DataFrame) -> DataFrame:
        """Add the index of the cell that contains each row."""
        return df.withColumns(
            {name: floor(coord) for name, coord in self._scaled().items()}
        )

    def reachable_cells(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every cell that could contain a match."""
        radius_in_cells = _SAFETY_MARGIN / self.radii_per_cell
        df = df.withColumns(self._scaled())
        for name in self.cell:
            min_cell = floor(col(name) - radius_in_cells)
            max_cell = floor(col(name) + radius_in_cells)
            df = df.withColumn(name, explode(sequence(min_cell, max_cell)))
        return df

    def _scaled(self) -> dict[str, Column]:
        scaled_coords = (
            coord / (radius * self.radii_per_cell) for coord, radius in self.axes
        )
        return dict(zip(self.cell, scaled_coords, strict=True))


def with_nearest_airport(
    df: DataFrame, airports_df: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``nearest``, a struct of ``distance_km`` and ``airport_key``; null if no airport is within the radius.

    Each cell holds an array of the airports in range, which stays small because airports are sparse. The minimum
    is computed within the row, so ``df`` is never re-aggregated. Ties are broken by the lowest key.
    """
    grid = Grid.on_earth(radius_km, radii_per_cell=1.5)
    xyz_cols = dict(zip(("_x", "_y", "_z"), to_cartesian_km(row_point()), strict=True))
    valid_airports_df = airports_df.filter(GLOBAL_BBOX.contains(row_point()))
    sites_df = valid_airports_df.groupBy("latitude", "longitude").agg(
        F.min("airport_key").alias("airport_key")
    )
    site_list = sort_array(
        collect_list(struct("airport_key", "latitude", "longitude", *xyz_cols))
    )
    sites_by_cell_df = (
        grid.reachable_cells(sites_df.withColumns(xyz_cols))
        .groupBy(*grid.cell)
        .agg(site_list.alias("_sites"))
    )

    def chord_micrometres(site: Column) -> Column:
        """Return the chord length, which sorts like the arc without trigonometry. Rounding keeps ties stable."""
        dx, dy, dz = (site[axis] - col(axis) for axis in xyz_cols)
        return rint(sqrt(dx**2 + dy**2 + dz**2) * 1e9)

    candidates_df = grid.own_cell(df.withColumns(xyz_cols)).join(
        sites_by_cell_df, grid.cell, "left"
    )
    distances_df = with_column_no_pushdown(
        candidates_df, "_chords", transform("_sites", chord_micrometres)
    )
    nearest_site = get(
        "_sites", array_position("_chords", array_min("_chords")).cast("int") - 1
    )
    nearest_df = with_column_no_pushdown(distances_df, "nearest", nearest_site).drop(
        *grid.cell, *xyz_cols, "_sites", "_chords"
    )

    distance_km = great_circle_km(row_point(), col("nearest"))
    nearest_within_radius = when(
        distance_km <= radius_km,
        struct("nearest.airport_key", distance_km.alias("distance_km")),
    )
    return nearest_df.withColumn("nearest", nearest_within_radius)
