"""Column expressions for whole-value code replacement and per-layout rewrites."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave import catalogue

Rewrites = Mapping[str, Mapping[str, Column]]


def replace_exact(column: str | Column, codes: Mapping[str, str]) -> Column:
    """Replace a value that equals one of ``codes`` exactly; keep anything else.

    Compiles to one ``CASE`` expression, so it stays inside whole-stage codegen.
    Unknown values and nulls pass through unchanged.
    """
    col = F.col(column) if isinstance(column, str) else column
    if not codes:
        return col
    expr = None
    for code, label in codes.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(col)


def default_rewrites() -> dict[str, dict[str, Column]]:
    """The decode maps as rewrites, keyed by file layout (see ``catalogue.SCHEMA_OF``)."""
    return {
        schema: {column: replace_exact(column, codes) for column, codes in maps.items()}
        for schema, maps in catalogue.DECODE_MAPS.items()
    }


def apply_rewrites(df: DataFrame, entity: str, rewrites: Rewrites | None) -> DataFrame:
    """Apply the rewrites registered for ``entity``'s file layout.

    Definitions use the description layout, so they receive the description
    rewrites.  ``None`` means the default decode maps.
    """
    table = default_rewrites() if rewrites is None else rewrites
    exprs = dict(table.get(catalogue.SCHEMA_OF[entity], {}))
    return df.withColumns(exprs) if exprs else df
