"""Parse landed CSV export lines into typed order lines, binding columns by each file's header.

The landed table holds one row per text line: ``(file_name, line_number, line)``.
A file is the rows sharing a file name; a re-landed copy of a file repeats the
same ``(file_name, line_number)`` rows, so de-duplicating on that pair loads
each file once. Line 1 is the header and gives the column order.

Parsing runs entirely in Spark expressions: fields split on commas outside
double quotes, a quoted value may follow spaces, and commas inside a quoted
amount are thousands separators. Each field is validated with a pattern and a
``try_`` cast, so a bad value marks its line bad instead of failing the job.
Headers join the data lines as a small per-file table (one row per file),
broadcast when a count proves it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.physical import broadcast_if_small
from starmart.sources.schemas import CSV_STANDARD_COLUMNS

STANDARD_HEADER = ",".join(CSV_STANDARD_COLUMNS)
KEYS = ("product_key", "customer_key")
DATES = ("order_date", "shipping_date", "due_date")
AMOUNTS = ("sales_amount", "price")
OPTIONAL = ("shipping_date", "due_date", "price")
PARSED_COLUMNS = ("file_name", "line_number", *CSV_STANDARD_COLUMNS)


def landed_files(landed: DataFrame) -> DataFrame:
    """One copy of each landed line: rows equal in (file_name, line_number) are copies."""
    return landed.dropDuplicates(["file_name", "line_number"])


def _is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas that are outside double quotes, those with an even number of quotes behind them.

    Every second part between quotes, counted from the end, lies outside. Its
    commas become line breaks, which no line holds, and the line is cut at them.
    """
    parts = F.split(line, '"')
    marked = F.transform(parts, lambda part, i: F.when((F.size(parts) - i) % 2 == 1, F.translate(part, ",", "\n")).otherwise(part))
    return F.split(F.array_join(marked, '"'), "\n")


def _field(values: Column, header: Column, name: str) -> Column:
    """The raw text of column ``name``, by its position in the file's header."""
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(values, F.greatest(pos, F.lit(1))))


def _typed(name: str) -> Column:
    """The typed value of one field under the ingestion rules, from its text ``_value_<name>``; null if it breaks them."""
    value = F.col(f"_value_{name}")
    if name == "order_number":
        return value
    if name in KEYS:
        return F.when(value.rlike(r"^-?[0-9]+$"), value.try_cast("bigint"))
    if name == "quantity":
        return F.when(value.rlike(r"^-?[0-9]+$"), value.try_cast("int"))
    if name in DATES:
        return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"))
    return F.when(value.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$"), value.try_cast("decimal(18,2)"))


def _is_valid(name: str) -> Column:
    """Whether a field keeps the ingestion rules, from its text and its typed value."""
    empty = F.col(f"_value_{name}") == ""
    if name == "order_number":
        return ~empty
    return empty | F.col(name).isNotNull() if name in OPTIONAL else F.col(name).isNotNull()


def _with_typed_fields(data: DataFrame) -> DataFrame:
    """Add the nine typed fields. Each step reads columns of the one before, so no text is cut or matched more than once."""
    def step(df: DataFrame, prefix: str, make) -> DataFrame:
        return df.withColumns({prefix + name: make(name) for name in CSV_STANDARD_COLUMNS})

    def text(name: str) -> Column:  # spaces before an opening quote are ignored and the quotes removed
        inner = F.regexp_extract(f"_raw_{name}", r'^\s*"(.*)"$', 1)
        if name in AMOUNTS:
            inner = F.regexp_replace(inner, ",", "")
        return F.when(F.col(f"_raw_{name}").rlike(r'^\s*".*"$'), inner).otherwise(F.col(f"_raw_{name}"))

    raw = step(data, "_raw_", lambda name: _field(F.col("_values"), F.col("_header"), name))
    return step(step(raw, "_value_", text), "", _typed)


def parse_landed_lines(landed: DataFrame) -> DataFrame:
    """Every non-empty data line with typed columns, ``is_good`` and the first failing rule.

    Columns: file_name, line_number, line, the nine typed order-line columns,
    ``is_good`` and ``reason`` (null for good lines).
    """
    lines = landed_files(landed)
    headers = (lines.where(F.col("line_number") == 1)
               .select("file_name",
                       F.transform(F.split("line", ","), lambda c: F.trim(c)).alias("_header")))
    data = (lines.where((F.col("line_number") > 1) & ~_is_blank(F.col("line")))
            .join(broadcast_if_small(headers), "file_name", "left")
            .withColumn("_values", split_fields(F.col("line"))))
    reason = F.when(F.col("_header").isNull(), F.lit("file has no header line"))
    reason = reason.when(F.size("_values") != 9, F.lit("expected 9 fields"))
    for name in CSV_STANDARD_COLUMNS:
        reason = reason.when(~F.coalesce(_is_valid(name), F.lit(False)), F.lit(f"invalid {name}"))
    return (_with_typed_fields(data)
            .select("file_name", "line_number", "line", *CSV_STANDARD_COLUMNS, reason.alias("reason"))
            .withColumn("is_good", F.col("reason").isNull()))


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed order lines that passed every rule, repeated lines kept."""
    return parsed.where("is_good").select(*PARSED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that failed, with file name, line number, raw text and the first failing rule."""
    return parsed.where(~F.col("is_good")).select("file_name", "line_number", "line", "reason")


def ingest_landed_sales_csv(landed: DataFrame) -> DataFrame:
    """Typed order lines parsed from landed CSV lines, one row per good data line."""
    return good_lines(parse_landed_lines(landed))


def csv_file_load_report(landed: DataFrame) -> DataFrame:
    """Per landed file: landings, whether the header is standard, and data, good, bad and blank lines."""
    copies = (landed.where(F.col("line_number") == 1).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.max(F.col("line") == F.lit(STANDARD_HEADER)).alias("standard_header")))
    lines = landed_files(landed)
    blanks = (lines.groupBy("file_name")
              .agg(F.count_if((F.col("line_number") > 1) & _is_blank(F.col("line"))).alias("blank_lines")))
    parsed = (parse_landed_lines(landed).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("data_lines"),
                   F.count_if("is_good").alias("good_lines"),
                   F.count_if(~F.col("is_good")).alias("bad_lines")))
    files = lines.select("file_name").distinct()
    out = (files.join(copies, "file_name", "left").join(blanks, "file_name", "left")
           .join(parsed, "file_name", "left"))
    zero = F.lit(0).cast("long")
    return out.select("file_name",
                      F.coalesce("copies", zero).cast("long").alias("copies"),
                      F.coalesce("standard_header", F.lit(False)).alias("standard_header"),
                      F.coalesce("data_lines", zero).cast("long").alias("data_lines"),
                      F.coalesce("good_lines", zero).cast("long").alias("good_lines"),
                      F.coalesce("bad_lines", zero).cast("long").alias("bad_lines"),
                      F.coalesce("blank_lines", zero).cast("long").alias("blank_lines"))
