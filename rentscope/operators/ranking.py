"""Global positions and running totals without a single-partition window.

`Window.orderBy(...)` with no partition moves every row into one task. Here
Spark range-partitions and sorts the rows once, and a reliable checkpoint
fixes the result: from then on a row's partition and place are facts that a
retried task reads back. Positions follow from the place within the partition
and the sizes of all earlier partitions. That offsets table has one row per
partition, so broadcasting it is bounded by the partition count, not by the data.

The order must be total (end it with a unique column) for the positions to
be reproducible. Orders are (column, ascending) pairs; nulls sort first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.session import shared_folder

Order = list[tuple[str, bool]]

# monotonically_increasing_id() holds the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def _sorted_rows(df: DataFrame, order: Order, partitions: int | None) -> DataFrame:
    """The rows in global order, checkpointed, with `_range` and `_local` (from 1)."""
    count = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.asc_nulls_first(name) if ascending else F.desc_nulls_first(name) for name, ascending in order]
    shared_folder(df.sparkSession)
    placed = df.repartitionByRange(count, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    numbered = placed.withColumn("_place", F.monotonically_increasing_id())
    return numbered.withColumns(
        {
            "_range": F.shiftright("_place", _PLACE_BITS),
            "_local": F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)) + 1,
        }
    ).drop("_place")


def ordered_positions(
    df: DataFrame,
    order: Order,
    position: str = "position",
    running: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based `position` in the global order, and inclusive running sums.

    `running` maps an output name to a numeric expression; each output is
    the sum of the expression over all rows up to and including this one.
    """
    running = running or {}
    local = ranged = _sorted_rows(df, order, partitions)
    upto = Window.partitionBy("_range").orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, expr in running.items():
        local = local.withColumn(f"_local_{name}", F.sum(expr).over(upto))

    totals = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_size"),
        *[F.sum(expr).alias(f"_total_{name}") for name, expr in running.items()],
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).cast("long").alias("_offset"),
        *[
            F.coalesce(F.sum(f"_total_{name}").over(earlier), F.lit(0)).alias(f"_offset_{name}")
            for name in running
        ],
    )
    placed = local.join(F.broadcast(offsets), on="_range", how="inner")
    outputs = {position: F.col("_local") + F.col("_offset")}
    for name in running:
        outputs[name] = F.col(f"_local_{name}") + F.col(f"_offset_{name}")
    placed = placed.withColumns(outputs)
    helpers = ["_range", "_local", "_offset"] + [
        f"{prefix}{name}" for name in running for prefix in ("_local_", "_offset_")
    ]
    return placed.drop(*helpers)


def dense_keys(df: DataFrame, order_column: str, key: str) -> DataFrame:
    """Number the rows 1..n in ascending order of a unique column, as bigint."""
    keyed = ordered_positions(df, [(order_column, True)], position=key)
    return keyed.select(key, *df.columns)


def positions_within(
    df: DataFrame,
    groups: list[str],
    order: Order,
    position: str = "position",
    running: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Like `ordered_positions`, but numbered and summed afresh in each group.

    Rows are ordered globally by (groups, order); each group's start offset
    is the smallest global position in it, read from a per-group aggregate.
    """
    running = running or {}
    values = {f"_v_{name}": expr for name, expr in running.items()}
    placed = ordered_positions(
        df.withColumns(values),
        [*[(g, True) for g in groups], *order],
        position="_gpos",
        running={f"_g_{name}": F.col(f"_v_{name}") for name in running},
        partitions=partitions,
    )
    # The numbered rows feed both the group starts and the final join; a
    # reliable checkpoint in the shared folder computes them once.
    shared_folder(df.sparkSession)
    placed = placed.checkpoint(eager=True)
    starts = placed.groupBy(*[F.col(g).alias(f"_sg_{g}") for g in groups]).agg(
        (F.min("_gpos") - 1).alias("_start"),
        *[
            F.min_by(F.col(f"_g_{name}") - F.col(f"_v_{name}"), F.col("_gpos")).alias(f"_start_{name}")
            for name in running
        ],
    )
    condition = None
    for g in groups:
        clause = F.col(g).eqNullSafe(F.col(f"_sg_{g}"))
        condition = clause if condition is None else condition & clause
    joined = placed.join(starts, on=condition, how="inner").drop(*[f"_sg_{g}" for g in groups])
    outputs = {position: F.col("_gpos") - F.col("_start")}
    for name in running:
        outputs[name] = F.col(f"_g_{name}") - F.col(f"_start_{name}")
    joined = joined.withColumns(outputs)
    helpers = ["_gpos", "_start"] + [f"{p}{n}" for n in running for p in ("_g_", "_v_", "_start_")]
    return joined.drop(*helpers)
