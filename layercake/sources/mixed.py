"""One table for rows of several formats, without losing a value to another format's type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.functions.columns import quote
from layercake.sources.csv import fits_type
from layercake.sources.jsonl import UNFIT, UNFIT_TYPE


def _text(rows: DataFrame, name: str, kind: str) -> Column:
    nested = kind.startswith(("array", "struct", "map"))
    return F.to_json(quote(name)) if nested else F.col(quote(name)).cast("string")


def union_formats(parts: list[DataFrame]) -> DataFrame:
    """All rows of the parts, with columns matched by name, case ignored.

    A column has the type of the first part that holds it. A value of another part goes there if it
    comes back from that type as the same text. Otherwise its text is kept in `_unfit_values`, by
    the column's name, and the column is null.
    """
    columns: dict[str, tuple[str, str]] = {}
    for part in parts:
        for name, kind in part.dtypes:
            columns.setdefault(name.lower(), (name, kind))

    def aligned(part: DataFrame) -> DataFrame:
        own = {name.lower(): (name, kind) for name, kind in part.dtypes}
        out, left = [], []
        for key, (name, kind) in columns.items():
            if key not in own:
                out.append(F.lit(None).cast(kind).alias(name))
                continue
            source, have = own[key]
            if have == kind:
                out.append(F.col(quote(source)).alias(name))
                continue
            text = _text(part, source, have)
            simple = not kind.startswith(("array", "struct", "map"))
            fits = fits_type(text, kind) if simple else F.lit(False)
            out.append(F.when(fits, text.try_cast(kind) if simple else F.lit(None).cast(kind)).alias(name))
            left.append(F.struct(F.lit(name).alias("k"), F.when(~fits, text).alias("v")))
        entries = F.filter(F.array(*left), lambda e: e["v"].isNotNull()) if left else None
        unfit = F.when(F.size(entries) > 0, F.map_from_entries(entries)) if left else F.lit(None)
        return part.select(*out, unfit.cast(UNFIT_TYPE).alias(UNFIT))

    return reduce(DataFrame.unionByName, map(aligned, parts))
