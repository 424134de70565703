"""Landing CSV files, as files or as a table of their physical lines.

Landing data arrives as headered CSV. Two forms are supported:

* CSV files on any storage Spark lists, read with ``spark.read.csv``
  (:func:`read_csv_files`).
* A line table with columns ``file``, ``line_no`` (1-based) and ``line``
  (the text without its line break). Records are formed from it with
  DataFrame operations, so a file is never funnelled through one task.

Two dialects turn text into records:

``default``
    Spark's CSV reader with its default options: every non-empty line after
    the header is one record, even inside a quoted field; a field starting
    with a double quote runs to the next double quote, which is dropped.
``standard``
    RFC 4180 CSV (``multiLine`` with ``"`` as escape): a record ends at a line
    break outside quotes; a quoted field may hold commas, line breaks and
    doubled quotes; empty lines give no record.

In both, an empty field, quoted or not, is null; missing trailing fields are
null; extra fields are dropped; other values keep case and white space.
Fields are matched to columns by the file's own header, so files of one table
may order their columns differently.

A quote opens a quoted field only at the field's start; inside an unquoted field
it is text, and so is what follows a quoted field's closing quote. Whether a line
starts inside a quoted field therefore depends on all lines before it. Each line is
a function from that answer at its start to the answer at its end, and functions of
consecutive lines compose. They are composed in two levels: within chunks of
``CHUNK_LINES`` lines, then over the chunks of each file. Every window therefore holds
a bounded number of rows however large a file is. (One record is still one group: a
quoted field left open runs, as in any CSV reader, to the end of its file.)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Lines per chunk of the two-level prefix sums.
CHUNK_LINES = 1 << 13

# One field of the default dialect, preceded by its comma (a comma is
# prepended to the line): a double-quoted run without inner quotes, or
# anything up to the next comma.
_DEFAULT_FIELD = r',("[^"]*"|[^,]*)'
# One field of the standard dialect: a quoted run in which doubled quotes
# stand for one quote (line breaks allowed) and what follows its closing quote,
# or anything up to the next comma. Possessive quantifiers keep an
# unterminated quote from backtracking.
_STANDARD_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*)'
# The quoted run of such a field, and the text behind it.
_QUOTED = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'

DIALECTS = ("default", "standard")


def read_csv_files(spark: SparkSession, path: str, dialect: str = "default", **options) -> DataFrame:
    """Headered CSV files as text columns, matched by name.

    Spark reads all files of one scan by the first file's header, so files are
    grouped by their header line and each group is one scan.
    """
    reader = spark.read.option("header", "true")
    if dialect == "standard":
        reader = reader.option("multiLine", "true").option("escape", '"')
    first = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    heads = first.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = heads.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy(F.desc(F.size("files")), "header")
    scans = [reader.options(**options).csv(sorted(r["files"])) for r in groups.collect()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def table_of_file(file: Column, tables: dict[str, object]) -> Column:
    """The table a landing file belongs to, from its top folder; null if none."""
    expr = F.lit(None).cast("string")
    for name in sorted(tables):
        expr = F.when(file.startswith(f"{name}/"), F.lit(name)).otherwise(expr)
    return expr


def split_fields(text: Column, dialect: str = "default") -> Column:
    """The raw fields of one record, quotes still in place."""
    pattern = _DEFAULT_FIELD if dialect == "default" else _STANDARD_FIELD
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(pattern), 1)


def field_value(raw: Column, dialect: str = "default") -> Column:
    """A raw field's value: quotes removed (doubled quotes undone in the
    standard dialect) and empty text as null."""
    if dialect == "standard":
        quoted = raw.startswith('"')
        inner = F.concat(F.replace(F.regexp_extract(raw, _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(raw, _QUOTED, 2))
    else:
        quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
        inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value != "", value)


def headers(lines: DataFrame, dialect: str = "default") -> DataFrame:
    """One row per file: its header text and column names."""
    head = lines.where(F.col("line_no") == 1).select("file", F.col("line").alias("header"))
    names = F.transform(split_fields(F.col("header"), dialect), lambda f: F.coalesce(field_value(f, dialect), F.lit("")))
    return head.withColumn("header_names", names)


def default_record_lines(lines: DataFrame) -> DataFrame:
    """Records of the default dialect: file, line_no, raw. Each non-empty line after the header is one."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file", "line_no", F.col("line").alias("raw")
    )


# Where a parser stands between two characters of a line.
_AT_START, _IN_TEXT, _QUOTED_TEXT, _AFTER_QUOTE = range(4)


def _ends_quoted(line: Column, inside: bool) -> Column:
    """Whether a line ends inside a quoted field, if it starts inside one or at a field's start.

    Only quotes and the character before them matter, so the line is followed from quote to quote.
    """

    def behind(state: Column, text: Column) -> Column:
        at_start = F.when(text.endswith(","), _AT_START).otherwise(_IN_TEXT)
        return F.when((state == _QUOTED_TEXT) | (text == ""), state).otherwise(at_start)

    def quote(state: Column) -> Column:
        after = F.array(*map(F.lit, (_QUOTED_TEXT, _IN_TEXT, _AFTER_QUOTE, _QUOTED_TEXT)))
        return F.get(after, state)

    texts = F.split(line, '"', -1)
    start = F.lit(_QUOTED_TEXT if inside else _AT_START)
    last = F.aggregate(F.slice(texts, F.lit(1), F.size(texts) - 1), start, lambda state, text: quote(behind(state, text)))
    return F.when(line.contains('"'), behind(last, F.element_at(texts, -1)) == _QUOTED_TEXT).otherwise(inside)


def _with_state_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``_before_out`` and ``_before_in``: whether a row starts inside a quoted field.

    That holds if the first row of its ``keys`` starts outside or inside of one;
    ``_from_out`` and ``_from_in`` tell the same for each row's end. A row that ends
    alike from both fixes the answer. Rows after it may swap it or keep it.
    """
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    fixes = F.col("_from_out") == F.col("_from_in")
    swaps = F.col("_from_out") & ~F.col("_from_in")
    rows = rows.withColumn("_swaps", F.coalesce(F.count_if(swaps).over(before), F.lit(0)))
    fixed = F.last(F.when(fixes, F.struct("_from_out", "_swaps")), ignorenulls=True).over(before)
    rows = rows.withColumn("_fixed", fixed)
    odd = (F.col("_swaps") - F.coalesce("_fixed._swaps", F.lit(0))) % 2 == 1
    known = F.col("_fixed._from_out")
    return rows.withColumns({"_before_out": F.coalesce(known, F.lit(False)) != odd, "_before_in": F.coalesce(known, F.lit(True)) != odd}).drop("_swaps", "_fixed")


def _state_after(before: str) -> Column:
    return F.when(F.col(before), F.col("_from_in")).otherwise(F.col("_from_out"))


def standard_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Records of the standard dialect: file, record_no, first_line_no, raw.

    A line that starts inside a quoted field continues the current record;
    otherwise a non-empty line starts a record and an empty one is skipped.
    ``raw`` is the record's lines joined by line feeds. Record 0 is the header.

    Inside a chunk of ``chunk_lines`` lines, the record starts are counted both for
    a chunk that starts inside a quoted field and for one that doesn't. One small
    pass over each file's chunks then tells which count holds.
    """
    chunked = lines.select(
        "file", "line_no", "line", F.floor((F.col("line_no") - 1) / chunk_lines).alias("_chunk"),
        _ends_quoted(F.col("line"), False).alias("_from_out"), _ends_quoted(F.col("line"), True).alias("_from_in"),
    )
    chunked = _with_state_before(chunked, ["file", "_chunk"], "line_no")
    upto = Window.partitionBy("file", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    nonempty = F.col("line") != ""
    chunked = chunked.withColumns(
        {f"_starts_{s}": F.count_if(nonempty & ~F.col(f"_before_{s}")).over(upto) for s in ("out", "in")}
    )
    totals = chunked.groupBy("file", "_chunk").agg(
        F.max_by(_state_after("_before_out"), "line_no").alias("_from_out"),
        F.max_by(_state_after("_before_in"), "line_no").alias("_from_in"),
        F.max("_starts_out").alias("_total_out"), F.max("_starts_in").alias("_total_in"),
    )
    over_chunks = Window.partitionBy("file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = _with_state_before(totals, ["file"], "_chunk").withColumnRenamed("_before_out", "_inside")
    starts = F.when(F.col("_inside"), F.col("_total_in")).otherwise(F.col("_total_out"))
    totals = totals.withColumn("_starts", starts).withColumn("_earlier", F.coalesce(F.sum("_starts").over(over_chunks), F.lit(0)))
    joined = chunked.join(totals.select("file", "_chunk", "_inside", "_earlier"), ["file", "_chunk"])
    continues = F.when(F.col("_inside"), F.col("_before_in")).otherwise(F.col("_before_out"))
    started = F.when(F.col("_inside"), F.col("_starts_in")).otherwise(F.col("_starts_out"))
    members = joined.where(continues | nonempty).withColumn("record_no", (F.col("_earlier") + started - 1).cast("long"))
    return members.groupBy("file", "record_no").agg(
        F.min("line_no").alias("first_line_no"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]),
            "\n",
        ).alias("raw"),
    )


def records_to_columns(
    records: DataFrame,
    head: DataFrame,
    columns: tuple[str, ...],
    dialect: str = "default",
    keep: tuple[str, ...] = ("file",),
) -> DataFrame:
    """Records as text columns named by their file's header (``head`` from :func:`headers`)."""
    return fields_to_columns(records.join(head.select("file", "header_names"), "file"), columns, dialect, keep)


def fields_to_columns(
    records: DataFrame, columns: tuple[str, ...], dialect: str = "default", keep: tuple[str, ...] = ("file",)
) -> DataFrame:
    """Records that carry their ``header_names`` as text columns of those names.

    Columns absent from a file's header, and fields past the end of a
    record, are null; fields beyond the header are dropped.
    """
    fields = split_fields(F.col("raw"), dialect)
    joined = records.withColumn("_fields", fields)
    values = []
    for c in columns:
        idx = F.array_position(F.col("header_names"), F.lit(c))
        pos_ok = (idx > 0) & (idx <= F.size("header_names"))
        raw = F.get(F.col("_fields"), (idx - 1).cast("int"))
        values.append(F.when(pos_ok, field_value(raw, dialect)).alias(c))
    return joined.select(*keep, *values)


def checked_records(lines: DataFrame, columns: tuple[str, ...], id_column: str) -> DataFrame:
    """Standard-CSV records as text columns, with ``file``, ``record_no``, ``raw`` and ``whole_id``.

    ``whole_id`` is the id as a 64-bit integer. It is null if the id is none,
    or if the record has more or fewer fields than its file's header. Raises
    for a file without a header line, whose records could not be read.
    """
    head = headers(lines, "standard").select("file", "header_names")
    headless = lines.select("file").distinct().join(head, "file", "left_anti").head(1)
    if headless:
        raise ValueError(f"landing file {headless[0]['file']} has no header line")
    records = standard_records(lines).where(F.col("record_no") >= 1).join(head, "file")
    width = F.size(split_fields(F.col("raw"), "standard")) == F.size("header_names")
    found = fields_to_columns(records.withColumn("_width", width), columns, "standard", ("file", "record_no", "raw", "_width"))
    whole = F.col("_width") & F.col(id_column).rlike(r"^ *[+-]?[0-9]+ *\z")
    return found.withColumn("whole_id", F.when(whole, F.trim(id_column).try_cast("bigint"))).drop("_width")
