"""CSV-like text files: header per file, record assembly, by-name alignment, type inference.

Each file carries its own header, and headers drift (reordered, upper-cased, a leading
U+FEFF, new columns in later files). Reading all files with one header would misalign
columns by position, so every record is mapped to the names of its own file's header.

Records are assembled from physical lines with a running count of double quotes per file:
a line continues the previous record while a quote is open. Quotes are counted for blocks of
lines first, and the blocks' totals are then added up, so that one large file is read by many
tasks. Fields are split with ``from_csv`` (RFC 4180 quoting, '""' inside quotes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.strings import strip_bom, strip_trailing_cr

FIELD_PREFIX = "_c"

# Lines of a file that one task puts in order.
BLOCK_LINES = 50_000

# Fields beyond the widest header that the parser itself leaves out.
SPARE_FIELDS = 16


def header_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Line 1 of each file without one trailing '\\r' (U+FEFF and case kept)."""
    return lines.where(F.col("line_no") == 1).select(
        "file_id", strip_trailing_cr(F.col("line")).alias("header"), *keep
    )


def header_names(header) -> F.Column:
    """Column names of a header: without a leading U+FEFF, split on commas, lower-cased."""
    return F.transform(F.split(strip_bom(header), ","), lambda n: F.lower(n))


def assemble_records(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Join physical lines into records (file_id, record_no, record, keep...).

    Line 1 is the header and is not a record. Empty lines outside quotes are skipped; while a
    double quote is open the record continues on the next line, joined by '\\n'.
    """
    body = lines.where(F.col("line_no") > 1).select(
        "file_id",
        F.expr(f"line_no div {BLOCK_LINES}").alias("_block"),
        "line_no",
        strip_trailing_cr(F.col("line")).alias("line"),
        *keep,
    )
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    # Within a block: is a quote open that was opened in it, and how many records have begun if
    # the block itself begins outside a quoted field, or inside one?
    place = Window.partitionBy("file_id", "_block").orderBy("line_no")
    before, so_far = (place.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    marked = (
        body.withColumn("_quotes", quotes)
        .withColumn("_odd", F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2)
        .withColumn("_outside", F.sum(1 - F.col("_odd")).over(so_far))
        .withColumn("_inside", F.sum("_odd").over(so_far))
    )
    blocks = marked.groupBy("file_id", "_block").agg(
        F.sum("_quotes").alias("quotes"), F.max("_outside").alias("out"), F.max("_inside").alias("in")
    )
    earlier = Window.partitionBy("file_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.sum(F.when(F.col("_open"), F.col("in")).otherwise(F.col("out"))).over(earlier)
    blocks = blocks.select("file_id", "_block", "_open", F.coalesce(begun, F.lit(0)).alias("_begun"))
    here = F.when(F.col("_open"), F.col("_inside")).otherwise(F.col("_outside"))
    numbered = marked.join(blocks, ["file_id", "_block"]).withColumn("record_no", F.col("_begun") + here)
    records = numbered.groupBy("file_id", "record_no").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]
            ),
            "\n",
        ).alias("record"),
        *[F.first(k).alias(k) for k in keep],
    )
    return records.where(F.col("record") != "")


def parse_records(
    records: DataFrame, headers: DataFrame, width: int, columns: list[str], keep: list[str]
) -> DataFrame:
    """Split records into fields and map each to its file's header name.

    Values stay text exactly as written (spaces kept); an empty unquoted field is null, a
    quoted one ("") an empty string; a
    field the header does not name is dropped, and a name without a field is null.
    """
    schema = ", ".join(f"{FIELD_PREFIX}{i} string" for i in range(width))
    # Only an unquoted empty field is null; U+FFFF, which text never holds, stands for it.
    opts = {"escape": '"', "mode": "PERMISSIVE", "nullValue": "\uffff", "emptyValue": ""}
    # The parser's table of fields is small; of a record with far more, the first ones are cut out.
    opts["maxColumns"] = str(width + SPARE_FIELDS + 1)
    commas = F.length("record") - F.length(F.replace("record", F.lit(","), F.lit("")))
    first = rf'^(?:(?:"(?:[^"]|"")*+"|[^,]*+)(?:,|\z)){{0,{width}}}+'
    record = F.when(
        commas > width + SPARE_FIELDS - 1, F.regexp_extract("record", first, 0)
    ).otherwise(F.col("record"))
    fields = F.from_csv(record, schema, opts)
    names = headers.select("file_id", header_names(F.col("header")).alias("_names"))
    joined = records.select("file_id", "record_no", fields.alias("_f"), *keep).join(
        names, "file_id"
    )
    values = F.array(*[F.col("_f").getField(f"{FIELD_PREFIX}{i}") for i in range(width)])
    staged = joined.select("file_id", "record_no", "_names", values.alias("_v"), *keep)
    out = []
    for name in columns:
        pos = F.array_position(F.col("_names"), F.lit(name))
        out.append(F.when(pos > 0, F.try_element_at(F.col("_v"), pos.cast("int"))).alias(name))
    return staged.select(*out, *keep)


def header_plan(headers: DataFrame, listed: DataFrame) -> tuple[int, list[str]]:
    """The widest header and the union of column names, ordered by first appearance.

    A name's place is set by the earliest-listed file that has it, then by its position in
    that header. Only one row per distinct name reaches the driver.
    """
    named = headers.join(listed, "file_id").select(
        "listed_ts", "file_id", F.posexplode(header_names(F.col("header"))).alias("pos", "name")
    )
    order = (
        named.groupBy("name")
        .agg(F.min(F.struct("listed_ts", "file_id", "pos")).alias("first"))
        .orderBy("first")
        .collect()
    )
    width_row = headers.agg(F.max(F.size(header_names(F.col("header")))).alias("w")).first()
    width = int(width_row["w"] or 0)
    return width, [r["name"] for r in order]


def read_csv_lines(
    lines: DataFrame, files: DataFrame, keep: list[str], columns: list[str] | None = None
) -> DataFrame:
    """Records of CSV-like files as string columns aligned by header name, plus `keep`.

    `lines` are (file_id, line_no, line) of the files; `files` their listings (file_id,
    listed_ts and the `keep` columns). Header-only files give no rows.
    """
    content = lines.join(files.select("file_id", *keep), "file_id")
    headers = header_lines(content, [])
    width, names = header_plan(headers, files.select("file_id", "listed_ts"))
    if width == 0:
        raise ValueError(
            "none of the files has a CSV header line: their content is not CSV text "
            "(check the declared or detected format)"
        )
    records = assemble_records(content, keep)
    return parse_records(records, headers, width, columns or names, keep)


# Inferred CSV types, narrowest first; a column takes the first type all its values fit.
INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp", "string")


def fits_type(value, type_name: str):
    """Whether a text can take a type and come back from it unchanged."""
    if type_name == "string":
        return F.lit(True)
    if type_name == "double":
        # Large numbers would come back with an exponent, but in plain form they are the same.
        plain = F.regexp_like(value, F.lit(r"^(-?[1-9][0-9]*|-?0(?=\..)|0)(\.[0-9]*[1-9])?\z"))
        return plain & (F.length(F.regexp_replace(value, "[^0-9]", "")) <= 15)
    # Most texts are no dates, and finding that out by parsing is slow; the form rules them out.
    day = r"^[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
    typed = {
        "date": F.when(F.regexp_like(value, F.lit(rf"{day}\z")), F.try_to_date(value, "yyyy-MM-dd")),
        "timestamp": F.when(F.regexp_like(value, F.lit(f"{day} ")), F.try_to_timestamp(value)),
    }.get(type_name, value.try_cast(type_name))
    return F.coalesce(typed.cast("string") == value, F.lit(False))


def infer_types(records: DataFrame, columns: list[str]) -> dict[str, str]:
    """Infer a type per text column from its non-null values, in one aggregation.

    Integers that fit give int, larger ones bigint, other numbers double, true/false
    boolean, ISO dates date, other timestamps timestamp; anything else, or a column with no
    value, is string. So is a column with a value that a cast would change: a number padded
    with spaces or zeros (such as 1.10), signed with + or of more digits than a double keeps, a
    time without a date or with an offset, or a month without a day.
    """
    if not columns:
        return {}
    cells = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns))
    fits = [F.bool_and(fits_type(F.col("value"), t)).alias(t) for t in INFERRED_TYPES[:-1]]
    found = (
        records.select(F.explode(cells).alias("cell")).select("cell.*")
        .where("value is not null").groupBy("name").agg(*fits).collect()
    )
    types = {r["name"]: next((t for t in INFERRED_TYPES[:-1] if r[t]), "string") for r in found}
    return {c: types.get(c, "string") for c in columns}


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to their inferred types (values were checked to fit)."""
    exprs = {}
    for c, t in types.items():
        if t == "string":
            continue
        if t == "date":
            exprs[c] = F.try_to_date(F.col(c), "yyyy-MM-dd")
        elif t == "timestamp":
            exprs[c] = F.try_to_timestamp(F.col(c))
        else:
            exprs[c] = F.col(c).try_cast(t)
    return df.withColumns(exprs) if exprs else df
