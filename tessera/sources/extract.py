"""Landing delivered CSV extract files (held one text line per row).

A delivery is the lines sharing (file_name, received_at); its line 1 is a
header naming the columns in readable form. Fields are split with Spark's
regular-expression functions, so parsing stays in the JVM:

* one trailing carriage return per line is dropped;
* a field opening with a double quote runs to its closing quote, a doubled
  quote inside standing for one; any other field runs to the next comma;
* a line that does not fit this grammar (an unclosed quote, text after a
  closing quote) is spoiled and counts as a field-count reject;
* an empty field is NULL.

Header names bind to sheet columns ignoring case, spaces and underscores.
The headers are one row per delivery (bounded by the number of files, not
their size); adaptive execution broadcasts them when small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schemas import (
    DECIMAL_COLUMNS,
    DEFAULTED_AMOUNTS,
    INT_COLUMNS,
    MONEY,
    SHEET_COLUMNS,
    SHEET_FIELDS,
)

# One CSV field: quoted (quotes doubled inside) or bare (not opening with a quote).
_FIELD = r'"(?:[^"]|"")*+"|(?:[^,"][^,]*+)?'
LINE_SHAPE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Each field preceded by a comma (one is put before the line), captured.
_FIELD_AFTER_COMMA = rf",({_FIELD})"
# Plain numbers as the int and decimal(10,2) columns accept them.
INT_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


# Deliveries up to this number are bound to their lines without a shuffle: about 2 MB.
BROADCAST_HEADERS = 10_000
HEADER_COPIES = 32


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def well_formed(line: Column) -> Column:
    return line.rlike(LINE_SHAPE)


def split_fields(line: Column) -> Column:
    """array<string> of the line's fields, unquoted; empty fields NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(f.startswith('"'), inner).otherwise(f)
        return F.nullif(value, F.lit(""))

    return F.transform(raw, unquote)


def normalize_name(name: Column) -> Column:
    """Header or column name folded for matching: no spaces/underscores, lower case."""
    return F.lower(F.regexp_replace(name, "[ _]", ""))


_NORMALIZED = {c: c.replace("_", "").lower() for c in SHEET_COLUMNS}


def _position_column(c: str) -> str:
    return f"_pos_{c}"


def delivery_headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: its field count and where each sheet column sits.

    The header is bound once per delivery, so each data line only picks
    fields by position: `_pos_<column>` is the 1-based field position, 0
    when the header lacks the column; `_width` is NULL for a spoiled header.
    """
    heads = lines.filter(F.col("line_no") == 1).select(
        "file_name", "received_at", strip_cr(F.col("line")).alias("line")
    )
    names = heads.select(
        "file_name",
        "received_at",
        F.when(well_formed(F.col("line")), F.transform(split_fields(F.col("line")), normalize_name))
        .alias("header"),
    )
    return names.select(
        "file_name",
        "received_at",
        F.size("header").alias("_width"),
        *[
            F.coalesce(F.array_position("header", F.lit(_NORMALIZED[c])), F.lit(0))
            .cast("int").alias(_position_column(c))
            for c in SHEET_COLUMNS
        ],
    ).withColumn("_width", F.when(F.col("_width") >= 0, F.col("_width")))


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Every data line with its fields bound to sheet columns, plus the reject reason.

    Output columns: the 29 sheet columns (text, numbers still unchecked
    text), source_file, source_line, received_at, line (as received, less
    the carriage return), reason (NULL for a landed line; field_count or
    bad_number otherwise).
    """
    data = lines.filter(F.col("line_no") > 1).select(
        "file_name", "received_at", "line_no", strip_cr(F.col("line")).alias("line")
    )
    headers = delivery_headers(lines)
    keys = ["file_name", "received_at"]
    if headers.count() <= BROADCAST_HEADERS:
        headers = F.broadcast(headers)  # the lines stay where they are
    else:  # a large delivery's lines meet several copies of its header
        keys.append("_copy")
        data = data.withColumn("_copy", F.pmod("line_no", F.lit(HEADER_COPIES)))
        headers = headers.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(HEADER_COPIES - 1))))
    joined = data.join(headers, keys, "left")
    fields = F.when(well_formed(F.col("line")), split_fields(F.col("line")))
    positions = [_position_column(c) for c in SHEET_COLUMNS]
    # The split is produced by a one-row generator: a later filter on the
    # parsed columns cannot be pushed below a generator, so it cannot copy
    # the split into each of its thirty-odd uses; it runs once per line.
    staged = joined.select(
        "file_name", "received_at", "line_no", "line", "_width", *positions,
        F.inline(F.array(F.struct(fields.alias("fields")))),
    )
    shape_ok = (
        F.col("_width").isNotNull()
        & F.col("fields").isNotNull()
        & (F.size("fields") == F.col("_width"))
    )

    def field(c: str) -> Column:
        pos = F.col(_position_column(c))
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))

    def present(c: str) -> Column:
        return F.col(_position_column(c)) > 0

    texts = {c: field(c) for c in SHEET_COLUMNS}
    number_ok = []
    for c in INT_COLUMNS:
        t = texts[c]
        number_ok.append(t.isNull() | (t.rlike(INT_TEXT) & t.try_cast("int").isNotNull()))
    for c in DECIMAL_COLUMNS:
        t = texts[c]
        number_ok.append(t.isNull() | (t.rlike(DECIMAL_TEXT) & t.try_cast(MONEY).isNotNull()))
    all_numbers_ok = number_ok[0]
    for cond in number_ok[1:]:
        all_numbers_ok = all_numbers_ok & cond
    reason = (
        F.when(~F.coalesce(shape_ok, F.lit(False)), F.lit("field_count"))
        .when(~all_numbers_ok, F.lit("bad_number"))
    )
    typed = []
    for name, dtype in SHEET_FIELDS:
        t = texts[name]
        if name in INT_COLUMNS or name in DECIMAL_COLUMNS:
            value = t.try_cast(dtype)
            if name in DEFAULTED_AMOUNTS:
                value = F.when(present(name), value).otherwise(F.lit(0).cast(MONEY))
        else:
            value = t
        typed.append(value.alias(name))
    return staged.select(
        *typed,
        F.col("file_name").alias("source_file"),
        F.col("line_no").cast("int").alias("source_line"),
        "received_at",
        "line",
        reason.alias("reason"),
    )
