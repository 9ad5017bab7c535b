"""Landing raw delivered CSV files from a table of their physical lines.

A raw file arrives as rows ``(file, line_no, line)``.  Fields are split on
the JVM with one regular expression (a field is a quoted run with doubled
quotes inside, or any run without commas), so no line is handed to Python.
Each file's header (line 1) is parsed once into a small table holding, for
every source column, its position in that file; data lines are then bound
to columns *by name* through that table.  Column order therefore never
changes values, a file may lack optional columns, and unknown columns are
dropped.

The header table has one row per file.  When it is proven small it is
broadcast, so data lines never shuffle; a table of very many files is
joined by a shuffle on the file key, which adaptive execution splits when
one file holds most of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.text import TOKENS, sql_name, sql_string
from sentinela.schema import EXPECTED_YEARS, FILE_PREFIX, REQUIRED_COLUMNS, SOURCE_COLUMNS
from sentinela.sources.versions import new_version

# One CSV field after a separating comma: a quoted field (doubled quotes
# inside) that ends the line or is followed by a comma, else any run of
# non-comma characters.  Possessive quantifiers keep matching linear on
# long free-text fields.
CSV_FIELD_REGEX = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'

DEFAULT_MAX_BROADCAST_FILES = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(line: Column | str) -> Column:
    """The fields of one comma-separated line, unquoted; an empty line has one empty field."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_REGEX), 1)
    return F.transform(raw, unquote)


def file_name_of(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def folder_of(path: Column | str) -> Column:
    """The part of a path before its last '/', or '' when there is none."""
    p = _col(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def yearly_name_matches(name: Column | str, prefix: str = FILE_PREFIX) -> Column:
    """Whether a file name matches ``<prefix>*.csv`` (case-sensitive)."""
    return _col(name).rlike(r"(?s)^" + prefix + r".*\.csv$")


def year_from_name(path: Column | str, prefix: str = FILE_PREFIX) -> Column:
    """2000 + the two digits following the prefix in the last path segment."""
    digits = F.regexp_extract(file_name_of(path), prefix + r"([0-9]{2})", 1)
    return F.when(digits != "", digits.cast("int") + 2000)


def expected_file_name(year: Column, prefix: str = FILE_PREFIX) -> Column:
    """The yearly file name of a year: prefix, two-digit year, .csv."""
    return F.format_string(prefix + "%02d.csv", year % 100)


def yearly_files(lines: DataFrame, file_col: str = "file_name", prefix: str = FILE_PREFIX) -> DataFrame:
    """The lines of files whose name matches the yearly pattern."""
    return lines.where(yearly_name_matches(file_name_of(file_col), prefix))


def headers(lines: DataFrame, file_col: str = "file_name",
            required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per file: its header fields, width, the position of every
    source column (0 when absent) and whether all required columns exist."""
    first = lines.where(F.col("line_no") == 1).groupBy(file_col).agg(F.min("line").alias("header_line"))
    parsed = first.select(file_col, split_csv_line("header_line").alias("header"))
    return parsed.select(
        file_col, "header",
        F.size("header").alias("n_header"),
        F.forall(F.array(*[F.lit(c) for c in required]), lambda r: F.array_contains(F.col("header"), r)).alias("ok"),
        *[F.expr(f"CAST(array_position(header, {sql_string(c)}) AS INT)").alias(f"pos__{c}")
          for c in SOURCE_COLUMNS],
    )


def _small(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


@dataclass(frozen=True)
class Landing:
    """The result of landing raw lines.

    ``rows``: one row per data line bound by header name (file key,
    ``line_no`` and the 43 source columns, missing tokens null).
    ``quarantine``: data lines with more fields than their header.
    ``layout``: files lacking a required column, one row per absent column.
    """

    rows: DataFrame
    quarantine: DataFrame
    layout: DataFrame


def land_lines(lines: DataFrame, file_col: str = "file_name",
               max_broadcast_files: int = DEFAULT_MAX_BROADCAST_FILES,
               first_lines: DataFrame | None = None) -> Landing:
    """Bind every data line of every file to the source columns by header name.

    ``first_lines`` holds the files' first lines where they can be had for less than a pass over ``lines``.
    """
    first_lines = lines if first_lines is None else first_lines
    head = headers(first_lines, file_col)
    if _small(head, max_broadcast_files):
        head = F.broadcast(head)
    data = lines.where(F.col("line_no") > 1).select(
        file_col, "line_no", "line", split_csv_line("line").alias("fields"))
    joined = data.join(head, file_col).withColumn("n_fields", F.size("fields"))

    def value(c: str) -> Column:
        # get() is null for an index outside the fields, so an absent column (position 0) is null.
        field = f"get(fields, {sql_name('pos__' + c)} - 1)"
        return F.expr(f"CASE WHEN {field} IN {TOKENS} THEN NULL ELSE {field} END").alias(c)

    rows = (
        joined.where(F.col("ok") & (F.col("n_fields") <= F.col("n_header")))
        .select(file_col, F.col("line_no").cast("bigint").alias("line_no"), *[value(c) for c in SOURCE_COLUMNS])
    )
    quarantine = joined.where(F.col("ok") & (F.col("n_fields") > F.col("n_header"))).select(
        file_col, "line_no", "n_fields", "n_header", "line")
    layout = missing_required(first_lines, file_col)
    return Landing(rows, quarantine, layout)


def missing_required(lines: DataFrame, file_col: str = "file_name",
                     required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per file and required column absent from its header."""
    head = headers(lines, file_col, required)
    return head.select(
        file_col,
        F.explode(F.array_except(F.array(*[F.lit(c) for c in required]), F.col("header"))).alias("missing_column"),
    )


# Jobs over the raw-line table ------------------------------------------------

def file_discovery(lines: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Matching files per folder with their line counts; folders without one get a null name."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines")).select(
        folder_of("file_name").alias("folder"), file_name_of("file_name").alias("name"), "n_lines",
        yearly_name_matches(file_name_of("file_name"), prefix).alias("matches"))
    matching = per_file.where("matches").select("folder", "name", "n_lines")
    empty = (
        per_file.groupBy("folder").agg(F.max(F.col("matches").cast("int")).alias("any_match"))
        .where(F.col("any_match") == 0)
        .select("folder", F.lit(None).cast("string").alias("name"), F.lit(0).cast("bigint").alias("n_lines"))
    )
    return matching.unionByName(empty)


def layout_check(lines: DataFrame) -> DataFrame:
    """Matching files lacking a required column, one row per absent column."""
    return missing_required(yearly_files(lines))


def missing_columns_report(lines: DataFrame) -> DataFrame:
    """Per matching file: source columns its header lacks and unknown names it adds."""
    head = headers(yearly_files(lines))
    known = F.array(*[F.lit(c) for c in SOURCE_COLUMNS])
    absent = head.select("file_name", F.explode(F.array_except(known, F.col("header"))).alias("column_name"),
                         F.lit("absent").alias("kind"))
    unknown = head.select("file_name", F.explode(F.array_except(F.col("header"), known)).alias("column_name"),
                          F.lit("unknown").alias("kind"))
    return absent.unionByName(unknown)


def header_inventory(lines: DataFrame) -> DataFrame:
    """Per matching file: each header position, its name and whether it is a source column."""
    head = headers(yearly_files(lines))
    return head.select("file_name", F.posexplode("header").alias("pos", "column_name")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "column_name",
        F.col("column_name").isin(*SOURCE_COLUMNS).alias("known"))


def malformed_line_report(lines: DataFrame, max_broadcast_files: int = DEFAULT_MAX_BROADCAST_FILES) -> DataFrame:
    """Per matching file: data lines, and those with fewer or more fields than the header."""
    files = yearly_files(lines)
    head = headers(files).select("file_name", "n_header")
    if _small(head, max_broadcast_files):
        head = F.broadcast(head)
    counts = (
        files.where(F.col("line_no") > 1)
        .select("file_name", F.size(split_csv_line("line")).alias("n_fields"))
        .join(head, "file_name")
        .groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_data_lines"),
            F.count_if(F.col("n_fields") < F.col("n_header")).alias("n_short"),
            F.count_if(F.col("n_fields") > F.col("n_header")).alias("n_long"),
        )
    )
    names = files.select("file_name").distinct()
    return names.join(counts, "file_name", "left").select(
        "file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("n_data_lines", "n_short", "n_long")])


def missing_years(lines: DataFrame, years: Sequence[int] = EXPECTED_YEARS, prefix: str = FILE_PREFIX) -> DataFrame:
    """Per folder with any line: expected years whose yearly file is absent."""
    files = lines.select("file_name").distinct().select(
        folder_of("file_name").alias("folder"), file_name_of("file_name").alias("name"))
    expected = (
        files.select("folder").distinct()
        .withColumn("year", F.explode(F.array(*[F.lit(int(y)) for y in years])))
        .withColumn("expected_name", expected_file_name(F.col("year"), prefix))
    )
    return expected.join(
        files, (expected["folder"] == files["folder"]) & (expected["expected_name"] == files["name"]), "left_anti")


def extract_landing(lines: DataFrame) -> DataFrame:
    """Rows landed from every matching file, bound by header name."""
    return land_lines(yearly_files(lines)).rows


def extract_quarantine(lines: DataFrame) -> DataFrame:
    """Over-long data lines of matching files, with file and line number."""
    return land_lines(yearly_files(lines)).quarantine


def write_landed(landed: DataFrame, path: str, file_col: str = "file_name") -> str:
    """Write landed rows, partitioned by file, into a new version folder under ``path``; return it.

    Readers take the latest complete version (``versions.read_latest``), so a
    rerun after a stop yields a table in which every file is landed exactly
    once, and no earlier output is deleted.
    """
    target = new_version(path)
    landed.write.mode("errorifexists").partitionBy(file_col).parquet(target)
    return target


_FOLDER_SQL = "CASE WHEN strpos(file_name, '/') > 0 THEN regexp_extract(file_name, '^(.*)/[^/]*$', 1) ELSE '' END"
_NAME_SQL = "regexp_extract(file_name, '([^/]*)$', 1)"

# Expected-result SQL: matching files per folder, and folders without any.
FILE_DISCOVERY_SQL = f"""
WITH f AS (SELECT file_name, count(*) AS n_lines FROM extract_lines GROUP BY 1),
m AS (SELECT {_FOLDER_SQL} AS folder, {_NAME_SQL} AS name, n_lines,
             regexp_full_match({_NAME_SQL}, '(?s)CHIKBR.*\\.csv') AS matches FROM f)
SELECT folder, name, CAST(n_lines AS BIGINT) AS n_lines FROM m WHERE matches
UNION ALL
SELECT folder, NULL, CAST(0 AS BIGINT) FROM m GROUP BY folder HAVING NOT bool_or(matches)
"""

# Expected-result SQL: expected years 2021-2026 without their yearly file, per folder.
MISSING_YEARS_SQL = f"""
WITH names AS (SELECT DISTINCT {_FOLDER_SQL} AS folder, {_NAME_SQL} AS name FROM extract_lines),
expected AS (
  SELECT folder, y AS year, printf('CHIKBR%02d.csv', y % 100) AS expected_name
  FROM (SELECT DISTINCT folder FROM names), range(2021, 2027) t(y)
)
SELECT folder, CAST(year AS INTEGER) AS year, expected_name FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.folder = e.folder AND n.name = e.expected_name)
"""
