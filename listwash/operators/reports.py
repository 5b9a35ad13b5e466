"""Turning one aggregate pass into report rows.

Profiling asks many questions of a table; all of them run as aggregates of a single scan
and are then unpivoted into one report row per question. Partial aggregation happens on
every executor before the (one-row) final merge, so the scan is the only large cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agg_rows(
    df: DataFrame,
    rows: Sequence[Mapping[str, Column]],
    group_by: Sequence[str] = (),
    max_aggregates: int = 90,
    aggregates_per_row: int = 1,
) -> DataFrame:
    """Compute every expression of every row in one pass per chunk, then emit one row per entry.

    Each entry of ``rows`` maps output column names to expressions that may contain
    aggregates (``F.count_if(...)``), literals, or arithmetic over aggregates. All entries
    must give the same names and types. Entries are split into chunks of at most
    ``max_aggregates`` aggregate functions (``aggregates_per_row`` per entry): Spark stops
    generating code for an aggregate with more than 100 fields, and an interpreted
    aggregate is several times slower. Each chunk reads only the columns it needs.
    """
    per_chunk = max(1, max_aggregates // max(1, aggregates_per_row))
    frames = []
    for start in range(0, len(rows), per_chunk):
        aggs: list[Column] = []
        structs: list[Column] = []
        for row in rows[start : start + per_chunk]:
            fields = []
            for name, expr in row.items():
                alias = f"_v{len(aggs)}"
                aggs.append(expr.alias(alias))
                fields.append(F.col(alias).alias(name))
            structs.append(F.struct(*fields))
        grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
        frames.append(grouped.select(*group_by, F.inline(F.array(*structs))))
    return union_all(frames)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Put the columns of a one-row aggregate (such as a table's row count) on every row.

    Each column becomes a scalar subquery: Spark computes it once and uses the value as a
    constant, so no join is planned.
    """
    return df.withColumns({c: total.select(c).scalar() for c in total.columns})
