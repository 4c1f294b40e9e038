"""Expected total rewards of an absorbing Markov chain, computed by block Gauss-Jordan elimination.

The totals ``x`` solve ``x = transitions @ x + rewards``. The transition matrix, augmented with the reward
columns, is partitioned into square tiles. Each iteration eliminates one block of states from all equations,
accounting for the transitions through them in closed form. The result is therefore exact, and the number
of iterations depends only on the number of states, not on the time to absorption.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, posexplode

from trunkline.operators.numbering import with_descending_ids
from trunkline.workspace import materialize

BLOCK_STATES = 512

_BLOCK_SCHEMA = "tile_row bigint, tile_column bigint, cells array<struct<place: bigint, value: double>>"


def expected_total_rewards(
    states: DataFrame,
    transitions: DataFrame,
    reward_cols: Sequence[str],
    block_size: int = BLOCK_STATES,
) -> DataFrame:
    """Compute the expected sum of each reward column from each ``state`` until absorption.

    ``transitions`` has one row per (``state``, ``next_state``) with its probability in ``chance``.
    Absorption must be reachable from every state. Each task holds four ``block_size`` x ``block_size``
    tiles, and the number of reward columns must not exceed ``block_size``.
    """
    indexed = with_descending_ids(states.select("state", *reward_cols), first_id=0)
    num_blocks = ceil(indexed.size / block_size)
    state_index = indexed.rows.selectExpr("state", "-id AS row")
    entries = (
        transitions.join(state_index, "state")
        .join(state_index.toDF("next_state", "column"), "next_state")
        .selectExpr("row", "column", "double(chance) AS value")
        .union(
            indexed.rows.select(-col("id"), posexplode(array(*reward_cols))).withColumn(
                "pos", col("pos") + num_blocks * block_size
            )
        )
    )
    cell_expr = f"struct(row % {block_size} * {block_size} + column % {block_size} AS place, value)"
    tiles = entries.groupBy(
        *(expr(f"{axis} DIV {block_size} AS tile_{axis}") for axis in ("row", "column"))
    ).agg(expr(f"collect_list({cell_expr}) AS cells"))
    for pivot in range(num_blocks):
        tiles = materialize(_eliminate(tiles, pivot, num_blocks, block_size))

    solution = tiles.select("tile_row", inline("cells")).selectExpr(
        f"tile_row * {block_size} + place DIV {block_size} AS row",
        f"place % {block_size} AS reward",
        "value",
    )
    totals = (
        expr(f"sum(IF(reward = {index}, value, 0D)) AS {name}")
        for index, name in enumerate(reward_cols)
    )
    return state_index.join(solution, "row", "left").groupBy("state").agg(*totals)


def _eliminate(tiles: DataFrame, pivot: int, blocks: int, size: int) -> DataFrame:
    """Eliminate the pivot block and return the updated tiles to the right of the pivot column.

    Updating tile (i, j) requires three other tiles: (pivot, pivot), (i, pivot) and (pivot, j).
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def update_tile(key: tuple[pa.Scalar, pa.Scalar], group: pa.Table) -> pa.Table:
        row, column = (index.as_py() for index in key)
        tile_coords = zip(
            group["tile_row"].to_pylist(), group["tile_column"].to_pylist(), strict=True
        )
        cells_by_tile = dict(zip(tile_coords, group["cells"], strict=True))

        def to_dense(*coords: int) -> np.ndarray:
            tile = np.zeros((size, size))
            if coords in cells_by_tile:
                tile.put(
                    *(
                        field.to_numpy()
                        for field in cells_by_tile[coords].values.flatten()
                    )
                )
            return tile

        pivot_row_tile = np.linalg.solve(
            np.eye(size) - to_dense(pivot, pivot), to_dense(pivot, column)
        )
        tile = (
            pivot_row_tile
            if row == pivot
            else to_dense(row, column) + to_dense(row, pivot) @ pivot_row_tile
        )
        nonzero_indices = np.flatnonzero(tile)
        cells = pa.StructArray.from_arrays(
            [nonzero_indices, tile.take(nonzero_indices)], ["place", "value"]
        )
        result = {
            "tile_row": [row],
            "tile_column": [column],
            "cells": pa.ListArray.from_arrays([0, len(cells)], cells),
        }
        return pa.table(result).filter([len(cells) > 0])

    target_rows = (
        f"explode(IF(tile_row = {pivot}, sequence(0L, {blocks - 1}), array(tile_row)))"
    )
    target_columns = f"explode(IF(tile_column = {pivot}, sequence({pivot + 1}L, {blocks}), array(tile_column)))"
    replicated = tiles.withColumn("to_row", expr(target_rows)).withColumn(
        "to_column", expr(target_columns)
    )
    return replicated.groupBy("to_row", "to_column").applyInArrow(
        update_tile, _BLOCK_SCHEMA
    )
