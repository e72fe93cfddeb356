"""Reading batch CSV files: Spark's CSV reader for files, and a parser for raw uploaded lines.

Both tell a NULL (empty unquoted field) from an empty string (``""``), keep spaces,
bind columns by position and skip the header whatever its names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bulkload.functions import text as TX
from bulkload.operators.ordering import running_last, running_sum
from bulkload.session import cut_lineage

# Field count of each layout, by the file name's prefix.
LAYOUT_FIELDS = {"case": 4, "annotation": 6, "grant": 9}

# A quoted field: quotes doubled inside, commas and line breaks allowed. What follows the
# closing quote up to the next comma belongs to the field as plain text.
QUOTED = r'"(?:[^"]++|"")*+"'

# One CSV field with the comma before it. Records get a leading comma so that every
# field, the first included, has one.
FIELD_PATTERN = rf',({QUOTED}[^,]*+|[^,]*+)'

# A line that ends inside a quoted field: whole fields, then a quote that is not closed.
OPEN_PATTERN = rf'^(?:(?:{QUOTED}[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'

# Lines per block of the two-level running sums over a file's lines.
LINE_BLOCK = 4096


def read_csv_batch(spark: SparkSession, path: str, columns, multiline: bool = True) -> DataFrame:
    """Read CSV files into string columns bound by position, refusing malformed rows.

    ``multiline=True`` keeps quoted line breaks but reads each file in one task; use
    ``False`` for large files known to have none. Rows with the wrong field count
    fail the read (FAILFAST); every column is materialised so none escapes the check.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )


def read_batch(spark: SparkSession, folder: str, names) -> DataFrame:
    """Physical lines of named CSV files in a folder of any storage: file_name, line_no, line.

    Large files are read by many tasks, also where quoted fields hold line breaks:
    ``assemble_records`` joins the lines afterwards. ``line_no`` rises through a file, with
    gaps: no line's number is above the byte where it begins, and a part of the file that a
    task read begins above all numbers of the part before. A name that is not there is an
    error; a file without any line gives no rows.
    """
    text = spark.read.option("lineSep", "\n").text([f"{folder.rstrip('/')}/{name}" for name in names])
    lines = cut_lineage(
        text.select(
            # Spark gives the name as in a URI, where only a plus sign stands for itself.
            F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_begin"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    first = lines.groupBy("file_name", "_begin").agg(F.min("_id").alias("_first"))
    # A line that begins right at a border belongs to the part before it.
    number = F.col("_begin") + (F.col("_begin") > 0).cast("int") + F.col("_id") - F.col("_first")
    return lines.join(first, ["file_name", "_begin"]).select("file_name", number.alias("line_no"), "line")


def layout_of(file_name: F.Column) -> F.Column:
    """Layout from the name prefix: 'case', 'annotation' or 'grant'."""
    return F.regexp_extract(file_name, r"^(case|annotation|grant)-", 1)


def expected_fields(layout: F.Column) -> F.Column:
    out = F.lit(None).cast("int")
    for name, n in LAYOUT_FIELDS.items():
        out = F.when(layout == name, F.lit(n)).otherwise(out)
    return out


def assemble_records(lines: DataFrame) -> DataFrame:
    """Join physical lines into CSV records: file_name, record_idx (1 = header), record, closed.

    A line continues the previous record when a quoted field is open before it. Most
    lines keep that state or swap it, whichever it is; others settle it. So it follows
    from the last line that settles it and the number of swaps since, found in blocks so
    that no single task holds a whole large file. A CR ending a line belongs to the line
    break. Where a quote is never closed, the record has ``closed`` false and only its
    first line, so that the rest of the file is not gathered into one row.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    by = {"order": ["line_no"], "bucket": "_blk", "within": ["file_name"]}
    l = lines.select(
        "file_name", "line_no", text.alias("text"),
        text.rlike(OPEN_PATTERN).cast("int").alias("_from_closed"),
        F.concat(F.lit('"'), text).rlike(OPEN_PATTERN).cast("int").alias("_from_open"),
        F.floor(F.col("line_no") / LINE_BLOCK).alias("_blk"),
    )
    l = l.withColumn("_swap", (F.col("_from_closed") > F.col("_from_open")).cast("int"))
    l = running_sum(l, values=["_swap"], **by)
    settled = F.when(F.col("_from_closed") == F.col("_from_open"), (F.col("_from_closed") + F.col("_swap_before")) % 2)
    l = running_last(l.withColumn("_settled", settled), value="_settled", out="_last", **by)
    l = l.withColumn("_start", 1 - ((F.coalesce("_last", F.lit(0)) + F.col("_swap_before")) % 2).cast("int"))
    l = running_sum(l, values=["_start"], **by)
    l = l.withColumn("record_idx", F.col("_start_before") + F.col("_start"))
    left_open = F.when(F.col("_start") == 1, F.col("_from_closed")).otherwise(F.col("_from_open"))
    ends = l.groupBy("file_name").agg(F.max_by(left_open, "line_no").alias("_open"), F.max("record_idx").alias("_end"))
    l = l.join(ends, "file_name").withColumn("closed", (F.col("_open") == 0) | (F.col("record_idx") < F.col("_end")))
    rec = l.where(F.col("closed") | (F.col("_start") == 1)).groupBy("file_name", "record_idx", "closed").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts")
    )
    joined = F.array_join(F.transform("_parts", lambda p: p["text"]), "\n")
    return rec.select("file_name", "record_idx", joined.alias("record"), "closed")


def split_fields(record: F.Column) -> F.Column:
    """CSV fields of a record: quoted fields unquoted, an empty unquoted field NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def value(f):
        quoted = F.regexp_extract(f, f"^{QUOTED}", 0)
        inside = F.regexp_replace(quoted.substr(F.lit(2), F.length(quoted) - 2), '""', '"')
        after = f.substr(F.length(quoted) + 1, F.length(f))
        return F.when(f.startswith('"'), F.concat(inside, after)).when(f == "", F.lit(None).cast("string")).otherwise(f)

    return F.transform(raw, value)


def parsed_records(lines: DataFrame) -> DataFrame:
    """Data records (after the header) with their fields and each file's layout.

    A record whose quote stays open has no fields, which refuses its file by field
    count; an open header counts as record 0.
    """
    rec = assemble_records(lines).where((F.col("record_idx") >= 2) | ~F.col("closed"))
    return rec.select(
        "file_name",
        (F.col("record_idx") - 1).cast("bigint").alias("record_no"),
        F.when(F.col("closed"), split_fields(F.col("record"))).otherwise(F.array().cast("array<string>")).alias("fields"),
        layout_of(F.col("file_name")).alias("layout"),
    )


def file_verdicts(lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per uploaded file: layout, records after the header, and why it is refused (or NULL)."""
    recs = records if records is not None else parsed_records(lines)
    want = expected_fields(F.col("layout"))
    f2, f5 = F.get(F.col("fields"), 1), F.get(F.col("fields"), 4)
    is_typed = F.col("layout").isin("annotation", "grant")
    agg = recs.groupBy("file_name").agg(
        F.count_if(F.col("record_no") > 0).alias("records"),
        F.count_if(F.size("fields") != want).alias("_bad_count"),
        F.count_if(is_typed & ~TX.is_label(f2)).alias("_bad_enum"),
        F.count_if((F.col("layout") == "grant") & f5.isNotNull() & ~F.coalesce(TX.is_int32_text(f5), F.lit(False))).alias("_bad_int"),
    )
    names = lines.select("file_name").distinct()
    out = names.join(agg, "file_name", "left").fillna(0, ["records", "_bad_count", "_bad_enum", "_bad_int"])
    reason = (
        F.when(F.col("_bad_count") > 0, F.lit("field_count"))
        .when(F.col("_bad_enum") > 0, F.lit("accessor_type"))
        .when(F.col("_bad_int") > 0, F.lit("permissions"))
    )
    return out.select(
        "file_name",
        layout_of(F.col("file_name")).alias("layout"),
        F.col("records").cast("bigint").alias("records"),
        reason.isNotNull().alias("refused"),
        reason.alias("reason"),
    )
