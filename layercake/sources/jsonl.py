"""JSON Lines: schema inference and parsing of landed lines, with corrupt-line capture.

Inference runs as a distributed aggregation: each object line is parsed to a variant, its
top-level fields are exploded, and ``schema_of_variant_agg`` merges the types of each key
across all lines. Parsing then applies ``from_json`` with the inferred schema, keeping every
line that is not a JSON object in ``_corrupt_record`` exactly as written.

Type rules (as a JSON reader infers them): integers give bigint, other numbers double, any
string or a mix of kinds string, true/false boolean, objects a struct of their merged keys
sorted by name, arrays an array of the merged element type, and a key that is only ever null
string. Nulls never change a type.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.functions.columns import quote
from layercake.functions.strings import is_blank_line

CORRUPT = "_corrupt_record"
# Values whose type doesn't fit their stored column, as text by column name.
UNFIT = "_unfit_values"
UNFIT_TYPE = "map<string,string>"
# Name of the parser's own corrupt-text field while a line is parsed.
_BAD = "__malformed_line"


def parsed_object(line: Column) -> Column:
    """The line as a variant when it is exactly one JSON object, else null."""
    # As an array, the line must have one element; two objects side by side don't parse.
    values = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).cast("array<variant>")
    # The inner function names the parsed line, so that it is parsed once for both of its uses.
    only = F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, v[0]))[0]
    return F.when(F.regexp_like(line, F.lit(r"^\s*\{")), only)


def is_corrupt(line: Column) -> Column:
    """True for a non-blank line that does not parse as one JSON object."""
    return ~is_blank_line(line) & parsed_object(line).isNull()


# Variant type names and the SQL type a JSON reader infers for them. Fractional numbers
# are decimals in a variant but doubles for a JSON reader; mixed kinds (VARIANT) and
# values never seen other than null (VOID) read as string.
# A type stands at the start, after a key's colon or within ARRAY<; keys stay as they are.
_PLACE = r"(?:^|(?<=: )|(?<=ARRAY<))"
_VARIANT_TO_SQL = [
    (re.compile(_PLACE + r"DECIMAL\(\d+,\s*\d+\)"), "DOUBLE"),
    (re.compile(_PLACE + r"FLOAT\b"), "DOUBLE"),
    (re.compile(_PLACE + r"(VOID|VARIANT|DATE|TIMESTAMP_NTZ|TIMESTAMP|BINARY)\b"), "STRING"),
    (re.compile(_PLACE + r"OBJECT<"), "STRUCT<"),
]


def variant_type_to_sql(type_text: str) -> str:
    """Translate a variant schema string into the type a JSON reader would infer."""
    for pattern, replacement in _VARIANT_TO_SQL:
        type_text = pattern.sub(replacement, type_text)
    return type_text


def _data_types(spark, schema: list[tuple[str, str]]) -> dict[str, T.DataType]:
    if not schema:
        return {}
    parsed = spark.range(0).select(
        F.from_json(F.lit("{}"), schema_ddl(schema)).alias("s")
    ).schema["s"].dataType
    return {f.name: f.dataType for f in parsed.fields}


def simple_type_names(spark, schema: list[tuple[str, str]]) -> dict[str, str]:
    """Lower-case Spark SQL names of the given types, as Spark itself prints them."""
    return {name: dt.simpleString() for name, dt in _data_types(spark, schema).items()}


def infer_top_level_types(lines: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Merged type of every top-level key over the object lines, per group.

    Returns (group columns..., column, variant_type); only lines that are JSON objects
    contribute, and each (group, key) is merged map-side before the shuffle.
    """
    group_by = group_by or []
    obj = parsed_object(F.col("line"))
    # A plain explode would have Spark look for empty objects first: in all lines of a table, even
    # where only those of some files are asked for.
    fields = lines.select(
        *group_by,
        F.explode_outer(obj.cast("map<string,variant>")).alias("column", "value"),
    ).where(F.col("column").isNotNull())
    types = fields.groupBy(*group_by, "column").agg(
        F.schema_of_variant_agg("value").alias("variant_type")
    )
    return types


def corrupt_groups(lines: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Groups (e.g. datasets or files) that contain at least one corrupt line."""
    group_by = group_by or []
    return (
        lines.where(is_corrupt(F.col("line")))
        .select(*group_by)
        .distinct()
    )


def infer_schema(lines: DataFrame) -> list[tuple[str, str]]:
    """The inferred top-level schema of a set of lines as (name, SQL type), sorted by name.

    Only one row per distinct top-level key reaches the driver. `_corrupt_record` is added
    last when any non-blank line is not a JSON object.
    """
    return _inferred(lines)[0]


def _inferred(lines: DataFrame) -> tuple[list[tuple[str, str]], set[str]]:
    """The inferred schema, and the keys that never hold anything but null.

    Each line is parsed once, for its types and for whether it is corrupt.
    """
    parsed = lines.select(parsed_object(F.col("line")).alias("object"), is_blank_line(F.col("line")).alias("blank"))
    fields = parsed.select(
        (~F.col("blank") & F.col("object").isNull()).alias("corrupt"),
        F.explode_outer(F.col("object").cast("map<string,variant>")).alias("column", "value"),
    )
    found = fields.groupBy("column").agg(
        F.schema_of_variant_agg("value").alias("variant_type"), F.bool_or("corrupt").alias("corrupt")
    ).collect()
    rows = [r for r in found if r["column"] is not None]  # without a name: lines without keys
    schema = sorted((r["column"], variant_type_to_sql(r["variant_type"])) for r in rows)
    if any(r["corrupt"] for r in found) and all(name != CORRUPT for name, _ in schema):
        schema.append((CORRUPT, "string"))
    return schema, {r["column"] for r in rows if r["variant_type"] == "VOID"}


def _covers(stored: T.DataType, found: T.DataType) -> bool:
    """Whether a nested type has a place for everything that another one holds."""
    if isinstance(stored, T.StructType) and isinstance(found, T.StructType):
        types = {f.name: f.dataType for f in stored.fields}
        return all(f.name in types and _covers(types[f.name], f.dataType) for f in found.fields)
    if isinstance(stored, T.ArrayType) and isinstance(found, T.ArrayType):
        return _covers(stored.elementType, found.elementType)
    wider = isinstance(stored, T.DoubleType) and isinstance(found, T.LongType)
    return stored == found or wider or isinstance(stored, T.StringType)


def schema_onto(lines: DataFrame, stored: dict[str, str]) -> tuple[list[tuple[str, str]], list[str]]:
    """A schema for lines that go into a table with the given column types.

    Known keys keep their stored types, and new ones are inferred. If values may not fit any more,
    the schema gets a column for their text (see `parse_lines`). The second result names the
    nested columns that hold keys the stored type has no place for.
    """
    inferred, empty = _inferred(lines)
    known = [(n, stored[n], t) for n, t in inferred if n in stored and n not in (CORRUPT, *empty)]
    schema = [(n, stored.get(n, t)) for n, t in inferred]
    was = _data_types(lines.sparkSession, [(n, t) for n, t, _ in known])
    now = _data_types(lines.sparkSession, [(n, t) for n, _, t in known])
    changed = [n for n in now if not _covers(was[n], now[n])]
    if changed:
        schema = [c for c in schema if c[0] != CORRUPT] + [(UNFIT, UNFIT_TYPE), (CORRUPT, "string")]
    return schema, [n for n in changed if isinstance(was[n], (T.StructType, T.ArrayType))]


def fitted_or_not(column: str, columns: list[str]) -> Column:
    """A column's values as text, wherever a load had to put them."""
    text = F.col(column).cast("string")
    return F.coalesce(text, F.col(UNFIT)[column]) if UNFIT in columns else text


def restore_unfit(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn those of the `columns` that have unfit values into text with all their values.

    Rows can then be compared by these columns: a key that was a number in early files and a text
    in later ones would else be null in the later rows. Objects and lists become JSON text.
    """
    if UNFIT not in rows.columns:
        return rows
    names = rows.select(F.explode(F.map_keys(UNFIT)).alias("name")).distinct()
    found = {r["name"] for r in names.collect()}  # column names only

    def text(name: str) -> Column:
        nested = isinstance(rows.schema[name].dataType, (T.StructType, T.ArrayType, T.MapType))
        value = F.to_json(quote(name)) if nested else F.col(quote(name)).cast("string")
        return F.coalesce(F.col(UNFIT)[name], value)

    return rows.withColumns({c: text(c) for c in columns if c in found})


def schema_ddl(schema: list[tuple[str, str]]) -> str:
    return ", ".join("`" + n.replace("`", "``") + "` " + t for n, t in schema)


def parse_lines(
    lines: DataFrame,
    schema: list[tuple[str, str]],
    keep: list[str],
    reshaped: Sequence[str] = (),
) -> DataFrame:
    """Parse non-blank lines with a schema; non-object lines go to `_corrupt_record`.

    Blank lines give no row. A valid object gives its top-level values (missing keys null);
    any other line gives nulls, and its exact text in `_corrupt_record` when the schema has
    that column. A number read into a string column keeps its JSON text. A value that doesn't
    fit its column's type is null, the other values stay, and the text is kept as well: of the
    value alone in `_unfit_values` when the schema has that column, else of the whole line. The
    columns named in `reshaped` always have their values' text kept there.
    """
    names = [n for n, _ in schema if n not in (CORRUPT, UNFIT)]
    fields = [(n, t) for n, t in schema if n not in (CORRUPT, UNFIT)]
    keep_unfit = any(n == UNFIT for n, _ in schema)
    keep_corrupt = any(n == CORRUPT for n, _ in schema)
    nonblank = lines.where(~is_blank_line(F.col("line")))
    keep_cols = [F.col(k) for k in keep]
    # from_json marks text with a malformed value in its own corrupt field; whether the line
    # is one object at all is judged apart from that
    ddl = schema_ddl([*fields, (_BAD, "string")])
    parsed = F.from_json(
        F.col("line"), ddl, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD}
    )
    # Each line is parsed once in either way; what is made of the results refers to these columns.
    staged = nonblank.select(
        F.col("line"), parsed.alias("__parsed"), parsed_object(F.col("line")).alias("__value"), *keep_cols
    )
    left = F.lit(None).cast(UNFIT_TYPE)
    if keep_unfit:
        missing = [
            F.when(F.col("__parsed").getField(n).isNull(), F.lit(n)) for n in names if n not in reshaped
        ]
        open_ = F.array_compact(F.array(*missing, *map(F.lit, reshaped)))
        found = F.map_filter(
            F.col("__value").cast("map<string,variant>"), lambda k, _: F.array_contains(F.col("__open"), k)
        )
        texts = F.transform_values(found, lambda _, v: F.try_variant_get(v, "$", "string"))
        left = F.when(F.size("__open") > 0, F.map_filter(texts, lambda _, v: v.isNotNull()))
        staged = staged.withColumn("__open", open_)
    staged = staged.select(
        "line", "__parsed", F.col("__value").isNotNull().alias("__object"), left.alias("__left"), *keep_cols
    ).withColumn("__unfit", F.when(F.size("__left") > 0, F.col("__left")))
    fits = F.col(f"__parsed.{_BAD}").isNull() | F.col("__unfit").isNotNull()
    values = [F.when(F.col("__object"), F.col("__parsed").getField(n)).alias(n) for n in names]
    extra = [F.col("__unfit").alias(UNFIT)] if keep_unfit else []
    if keep_corrupt:
        extra.append(F.when(~(F.col("__object") & fits), F.col("line")).alias(CORRUPT))
    return staged.select(*values, *extra, *keep_cols)
