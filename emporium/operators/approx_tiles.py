"""Equal-count tiles from approximate boundaries, without sorting every row.

The exact tiles of :func:`emporium.operators.ranking.ntile` sort the whole
table once per order. Here each order ``(value, tie)`` is cut at its tile
boundaries with a few aggregation passes that all run map-side first:

1. ``percentile_approx`` gives, for every boundary position, a value whose
   rank range lies within ``rows / accuracy`` of it;
2. one pass counts, for each such value, the rows below it and equal to it,
   which places the value's tie group exactly;
3. where a boundary position falls inside a tie group, the group is split at
   the exact tie-break key of that position: only the rows of those groups are
   sorted (one distributed sort over their union), never the whole table.

Each row's tile is then the number of boundary keys below it plus one, a
projection inside whole-stage code generation. Tiles never decrease along the
order; a row can land one tile off only when its exact position lies within
``rows / accuracy`` of a boundary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.ranking import materialized, with_position


def ntile_bounds(total: int, k: int) -> list[int]:
    """Last 1-based position of tiles 1..k-1 under the SQL NTILE rule (the
    first ``total % k`` tiles hold one row more)."""
    q, r = divmod(total, k)
    out, end = [], 0
    for i in range(1, k):
        end += q + 1 if i <= r else q
        out.append(end)
    return out


def approx_ntiles(
    df: DataFrame,
    orders: dict[str, Column],
    tie: str,
    k: int,
    accuracy: int = 10000,
) -> DataFrame:
    """Add one tile column (1..k) per entry of ``orders``.

    ``orders`` maps an output column to a numeric sort value (ascending; NULLs
    must already be mapped to a value that sorts where they belong). Ties are
    broken by ``tie`` ascending with NULLs first.
    """
    names = list(orders)
    # every pass below reads the input: store it once
    base = materialized(df.select("*", *[orders[n].alias(f"_v_{n}") for n in names]))
    probs = [p / k for p in range(1, k)]

    # pass 1: row count and approximate boundary values of every order
    first = base.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.percentile_approx(f"_v_{n}", probs, accuracy).alias(n) for n in names],
    ).first()
    total = first["_n"]
    if total == 0:
        return df.select("*", *[F.lit(None).cast("int").alias(n) for n in names])
    targets = ntile_bounds(total, k)
    values = {n: list(first[n]) for n in names}

    # pass 2: exact place of each boundary value's tie group
    counts = base.agg(
        *[
            agg
            for n in names
            for j, v in enumerate(values[n])
            for agg in (
                F.count_if(F.col(f"_v_{n}") < F.lit(v)).alias(f"{n}_{j}_lt"),
                F.count_if(F.col(f"_v_{n}") == F.lit(v)).alias(f"{n}_{j}_eq"),
            )
        ]
    ).first()

    # boundary j of order n: ("below", v) = tile > j from v on;
    # ("above", v) = tile > j only past v; ("split", v, k) = inside v's group
    plan: dict[tuple[str, int], tuple] = {}
    splits = []
    for n in names:
        for j, v in enumerate(values[n]):
            lt, eq = counts[f"{n}_{j}_lt"], counts[f"{n}_{j}_eq"]
            t = targets[j]
            if t <= lt:
                plan[(n, j)] = ("below", v)
            elif t >= lt + eq:
                plan[(n, j)] = ("above", v)
            else:
                plan[(n, j)] = ("split", v)
                splits.append((n, j, v, t - lt, eq))

    cut_keys = _split_keys(base, tie, splits) if splits else {}

    out = base
    for n in names:
        v_col = F.col(f"_v_{n}")
        past = []
        for j in range(k - 1):
            kind, v = plan[(n, j)]
            if kind == "below":
                past.append(v_col >= F.lit(v))
            elif kind == "above":
                past.append(v_col > F.lit(v))
            else:
                past.append((v_col > F.lit(v)) | ((v_col == F.lit(v)) & _tie_after(tie, cut_keys[(n, j)])))
        out = out.withColumn(n, (F.lit(1) + reduce(lambda a, b: a + b, [c.cast("int") for c in past])).cast("int"))
    return out.drop(*[f"_v_{n}" for n in names])


def _tie_after(tie: str, key) -> Column:
    """Tie-break column is past ``key`` in ascending order with NULLs first."""
    c = F.col(tie)
    if key is None:
        return c.isNotNull()
    return F.coalesce(c > F.lit(key), F.lit(False))


def _split_keys(base: DataFrame, tie: str, splits: list[tuple]) -> dict:
    """Tie-break key at a given place inside each split tie group.

    The rows of all split groups are tagged, unioned and numbered by one
    distributed sort on (tag, tie); group ``g`` starts after the rows of the
    groups before it, so its place ``p`` is global position offset + p."""
    parts, offset, wanted = [], 0, {}
    for tag, (n, j, v, place, size) in enumerate(splits):
        parts.append(
            base.filter(F.col(f"_v_{n}") == F.lit(v)).select(
                F.lit(tag).alias("_tag"), F.col(tie).alias("_tie")
            )
        )
        wanted[offset + place] = (n, j)
        offset += size
    rows = reduce(DataFrame.unionByName, parts)
    numbered = with_position(rows, [F.col("_tag").asc(), F.col("_tie").asc_nulls_first()])
    picked = numbered.filter(F.col("_pos").isin(list(wanted))).select("_pos", "_tie").collect()
    return {wanted[r["_pos"]]: r["_tie"] for r in picked}
