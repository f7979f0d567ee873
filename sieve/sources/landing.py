"""The landing folder: raw uploaded files as one row per file
(``path, modification_time, length, content``), the layout of Spark's
``binaryFile`` source.

Profiling and text parsing run as built-in expressions on the executors:
format and charset from the leading bytes, line ends and delimiter from the
decoded text, fields split with one regular expression per delimiter.  Only
workbooks (zip of XML) and embedded Parquet files need Python; they are
decoded file by file inside ``mapInPandas``.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import path_segment

# Delimiters in tie-break order, with the name used in profiles.
DELIMITERS = (",", ";", "\t", "|")
SAMPLE_LINES = 100
LINE_BREAK = r"\r\n|\r|\n"

# Characters that text files don't hold.
CONTROL = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"

# Declared columns of each submission kind, by path segment 2.
DECLARED = {
    "buildings": ("B_INST", "B_LOCATION", "B_OWNERSHIP", "B_YEAR", "B_NAME", "B_NUMBER",
                  "B_SNAME", "B_YEAR_CONS", "B_YEAR_REM", "B_REPLACE_COST", "B_CONDITION",
                  "B_GROSS", "B_COST_MYR", "B_RSKNBR", "B_AUX"),
    "rooms": ("R_INST", "R_YEAR", "R_BUILD_NUMBER", "R_NUMBER", "R_SUFFIX", "R_GROUP1",
              "R_USE_CATEGORY", "R_USE_CODE", "R_NAME", "R_STATIONS", "R_AREA", "R_DISAB_ACC",
              "R_PRORATION", "R_PRORATED_AREA", "R_UPDATE_DATE"),
}


def folder_above(spark: SparkSession, folder: str) -> str:
    """The full address of the folder that holds ``folder``, with a slash."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).getParent().toString().rstrip("/") + "/"


def read_landing(spark: SparkSession, folder: str, most_bytes: int | None = None) -> DataFrame:
    """Every file under a folder as one row (``binaryFile`` source).  Paths start
    with the folder's own name, so the segments that name kind, institution and
    submission count the same wherever the folder lies.  Files larger than
    ``most_bytes`` are left out, unread."""
    above = folder_above(spark, folder)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    if most_bytes is not None:
        files = files.where(F.col("length") <= most_bytes)
    return files.select(F.replace("path", F.lit(above), F.lit("")).alias("path"),
                        F.col("modificationTime").alias("modification_time"), "length", "content")


def read_delimited(spark: SparkSession, paths, columns, sep: str = "|", header: bool = False,
                   encoding: str = "UTF-8") -> DataFrame:
    """Delimited files from storage, columns taken by position under the
    declared names (all text); header names in the file are ignored.  Rows
    that do not parse keep their raw text in ``_corrupt_record``."""
    schema = ", ".join(f"`{c}` string" for c in columns) + ", _corrupt_record string"
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .csv(paths, sep=sep, header=header, encoding=encoding, quote='"', escape='"'))


def file_format(content: Column, length: Column) -> Column:
    """'empty', 'parquet', 'xlsx', 'text' or 'unknown', from the bytes only."""
    head = F.hex(F.substring(content, 1, 4))
    latin = F.decode(content, "ISO-8859-1")
    control = latin.rlike(CONTROL)
    return (
        F.when(length == 0, "empty")
        .when(head == "50415231", "parquet")
        .when(head == "504B0304", "xlsx")
        .when(~control, "text")
        .otherwise("unknown")
    )


def file_encoding(content: Column) -> Column:
    return (
        F.when(F.hex(F.substring(content, 1, 3)) == "EFBBBF", "utf-8-bom")
        .when(F.is_valid_utf8(content.cast("string")), "utf-8")
        .otherwise("iso-8859-1")
    )


def decoded_text(content: Column, encoding: Column) -> Column:
    """The file as text, byte-order mark removed; a byte that is not UTF-8 in a
    file marked as such reads as U+FFFD."""
    utf8 = F.regexp_replace(F.make_valid_utf8(content.cast("string")), "^\\x{FEFF}", "")
    return F.when(encoding == "iso-8859-1", F.decode(content, "ISO-8859-1")).otherwise(utf8)


def count_text(text: Column, token: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(token), F.lit("")))


def widest_delimiter(counts: list[Column]) -> Column:
    """The delimiter with the greatest count; of equal ones, the first."""
    return F.array_max(F.array(*[
        F.struct(n.alias("n"), F.lit(-i).alias("rank"), F.lit(d).alias("d"))
        for i, (n, d) in enumerate(zip(counts, DELIMITERS))]))["d"]


def declared_header(line: str, delimiter: str, kind: Column) -> Column:
    """Whether a file's first line names the declared columns of its kind."""
    cells = F.transform(F.split(line, F.concat(F.lit("\\Q"), F.col(delimiter), F.lit("\\E"))),
                        lambda x: F.lower(F.trim(x)))
    declared = F.when(kind == "buildings", F.array(*[F.lit(c.lower()) for c in DECLARED["buildings"]])) \
        .when(kind == "rooms", F.array(*[F.lit(c.lower()) for c in DECLARED["rooms"]]))
    return F.coalesce(cells == declared, F.lit(False))


def profile_files(files: DataFrame) -> DataFrame:
    """One row per file: ``path, format, encoding, line_end, delimiter,
    has_header`` (the last four only for text), plus the decoded ``text``
    and ``kind`` (path segment 2) for the loaders."""
    fmt = file_format(F.col("content"), F.col("length"))
    base = files.select("path", "content", fmt.alias("format"))
    is_text = F.col("format") == "text"
    enc = file_encoding(F.col("content"))
    with_text = base.select(
        "path", "format",
        F.when(is_text, enc).alias("encoding"),
        F.when(is_text, decoded_text(F.col("content"), enc)).alias("text"),
        path_segment(F.col("path"), 2).alias("kind"),
    )
    brk = F.regexp_extract("text", f"({LINE_BREAK})", 1)
    line_end = (F.when(brk == "\r\n", "CRLF").when(brk == "\r", "CR")
                .when(brk == "\n", "LF"))
    # Only the first lines are split off (the rest of the file stays in one
    # trailing element), so profiling never splits a whole large file.
    sample = F.array_join(
        F.slice(F.split("text", LINE_BREAK, SAMPLE_LINES + 1), 1, SAMPLE_LINES), "\n")
    delimiter = widest_delimiter([count_text(sample, d) for d in DELIMITERS])
    profiled = with_text.select(
        "*", F.when(is_text, line_end).alias("line_end"),
        F.when(is_text, delimiter).alias("delimiter"))
    first = profiled.withColumn("first", F.split("text", LINE_BREAK, 2)[0])
    header = declared_header("first", "delimiter", F.col("kind"))
    return first.select(*profiled.columns, F.when(is_text, header).alias("has_header"))


# Text in double quotes, with quotes inside doubled.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'


def _field_pattern(d: str) -> str:
    q = re.escape(d)
    return f'{q}({_QUOTED}(?={q}|\\z)|[^{q}]*)'


def split_fields(line: Column, delimiter: Column) -> Column:
    """Raw fields of a delimited line, quotes still on: a field wrapped in
    double quotes may hold the delimiter, and any other quote is text.  The line is read with a delimiter
    in front, so every field is matched together with the delimiter before
    it and no match is ever empty.  Use :func:`unquote` on each field."""
    out = None
    for d in DELIMITERS:
        fields = F.regexp_extract_all(F.concat(F.lit(d), line), F.lit(_field_pattern(d)), 1)
        out = F.when(delimiter == d, fields) if out is None else out.when(delimiter == d, fields)
    return out


def unquote(field: Column) -> Column:
    """A field's text: surrounding double quotes removed and '""' inside
    read as one quote (a scalar expression, so it stays in generated code).
    Quotes that don't wrap the whole field stay."""
    quoted = field.startswith('"') & field.rlike(f"^{_QUOTED}\\z")
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def text_rows(profiled: DataFrame) -> DataFrame:
    """``(path, row_no, fields, raw)`` for every data line of every text file:
    a final empty line is ignored and the header skipped when present."""
    text = profiled.where(F.col("format") == "text")
    lines = F.split("text", LINE_BREAK)
    n = F.size(lines)
    trimmed = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, n - 1)).otherwise(lines)
    exploded = text.select(
        "path", "delimiter", "has_header",
        F.posexplode(trimmed).alias("pos", "raw"))
    data = exploded.where(~(F.col("has_header") & (F.col("pos") == 0)))
    row_no = (F.col("pos") + F.when(F.col("has_header"), 0).otherwise(1)).cast("int")
    return data.select("path", row_no.alias("row_no"),
                       split_fields(F.col("raw"), F.col("delimiter")).alias("fields"), "raw")


def _column_letters(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def workbook_rows(data: bytes) -> list[list[str]]:
    """Rows of the first sheet of an .xlsx workbook as text cells ('' for
    empty cells); the first row is the header."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.iter(f"{_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
        sheet = "xl/worksheets/sheet1.xml"
        if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
            wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
            first = next(wb.iter(f"{_NS}sheet"), None)
            rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            if first is not None:
                rid = first.get(f"{_REL}id")
                for rel in rels:
                    if rel.get("Id") == rid:
                        target = rel.get("Target").lstrip("/")
                        sheet = target if target.startswith("xl/") else f"xl/{target}"
        root = ElementTree.fromstring(z.read(sheet))
    rows = []
    for row in root.iter(f"{_NS}row"):
        cells: dict[int, str] = {}
        for c in row.iter(f"{_NS}c"):
            pos = _column_letters(c.get("r", "")) or (max(cells) + 1 if cells else 1)
            kind = c.get("t")
            if kind == "s":
                v = c.find(f"{_NS}v")
                value = shared[int(v.text)] if v is not None and v.text else ""
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
            else:
                v = c.find(f"{_NS}v")
                value = v.text if v is not None and v.text is not None else ""
            cells[pos] = value
        rows.append(cells)
    # Rows are as wide as the header (or wider when they hold more cells);
    # cells missing in between or at the end are empty.
    header_width = max(rows[0]) if rows and rows[0] else 0
    out = []
    for cells in rows:
        width = max([header_width, *cells]) if cells else header_width
        out.append([cells.get(i, "") for i in range(1, width + 1)])
    return out


def parquet_rows(data: bytes) -> list[list[str | None]]:
    """Rows of an embedded Parquet file, every column as text."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    table = pq.read_table(io.BytesIO(data))
    cols = []
    for col in table.columns:
        try:
            cols.append(pc.cast(col, pa.string()).to_pylist())
        except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
            cols.append([None if v is None else str(v) for v in col.to_pylist()])
    return [list(r) for r in zip(*cols)] if cols else []


BINARY_ROWS_SCHEMA = "path string, row_no int, fields array<string>, raw string, error string"


def _decode_binary(batches):
    for pdf in batches:
        out = []
        for path, fmt, content in zip(pdf["path"], pdf["format"], pdf["content"]):
            data = bytes(content)
            try:
                rows = workbook_rows(data)[1:] if fmt == "xlsx" else parquet_rows(data)
            except Exception as exc:  # whatever is damaged costs only its own file
                out.append((path, None, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            out += [(path, i + 1, r, None, None) for i, r in enumerate(rows)]
        yield pd.DataFrame(out, columns=["path", "row_no", "fields", "raw", "error"]).astype(
            {"row_no": "Int32"})


def binary_rows(files: DataFrame) -> DataFrame:
    """``(path, row_no, fields, raw, error)`` for workbook and Parquet files,
    decoded file by file on the executors.  A damaged file is one row with its
    ``error`` and no row number."""
    fmt = file_format(F.col("content"), F.col("length"))
    return files.select("path", fmt.alias("format"), "content").where(
        F.col("format").isin("xlsx", "parquet")).mapInPandas(_decode_binary, BINARY_ROWS_SCHEMA)


def _arrow_sql_type(t) -> str:
    import pyarrow as pa

    simple = [
        (pa.types.is_string, "string"), (pa.types.is_large_string, "string"),
        (pa.types.is_float32, "float"), (pa.types.is_float64, "double"),
        (pa.types.is_int64, "bigint"), (pa.types.is_int32, "int"),
        (pa.types.is_int16, "smallint"), (pa.types.is_int8, "tinyint"),
        (pa.types.is_boolean, "boolean"), (pa.types.is_date32, "date"),
        (pa.types.is_timestamp, "timestamp"), (pa.types.is_binary, "binary"),
    ]
    for test, name in simple:
        if test(t):
            return name
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return str(t)


PARQUET_COLUMNS_SCHEMA = ("path string, actual_pos int, column_name string, actual_type string, "
                          "error string")


def _parquet_columns(batches):
    import pyarrow.parquet as pq

    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                schema = pq.read_schema(io.BytesIO(bytes(content)))
            except Exception as exc:  # whatever is damaged costs only its own file
                out.append((path, None, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            out += [(path, i + 1, f.name, _arrow_sql_type(f.type), None)
                    for i, f in enumerate(schema)]
        yield pd.DataFrame(out, columns=["path", "actual_pos", "column_name", "actual_type",
                                         "error"]).astype({"actual_pos": "Int32"})


def parquet_columns(files: DataFrame) -> DataFrame:
    """``(path, actual_pos, column_name, actual_type, error)`` of every column of
    every Parquet file, read from the file footers on the executors.  A damaged
    file is one row with its ``error`` only."""
    fmt = file_format(F.col("content"), F.col("length"))
    return files.where(fmt == "parquet").select("path", "content").mapInPandas(
        _parquet_columns, PARQUET_COLUMNS_SCHEMA)
