"""Reading the credit tables from any Spark path, Parquet or CSV.

Parquet is read as delivered. CSV is read as text (a declared schema would
bind by position, not by header), the usual NA tokens become NULL, and known
columns are cast by name to their declared types; unknown columns stay text.
Quoted fields may hold line breaks. A file that isn't whole fails the job and is named:
a quote that never closes when the table is opened, a line with too many fields when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskspark.functions.columns import DECIMAL_TEXT, as_number, truncate_long
from riskspark.sources.schemas import DATASET_TABLES, declared_schema

# Text that means "no value" in delivered CSV files, exactly as written.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
             "NaN", "None", "n/a", "nan", "null")

_RAW = "_raw_record"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def folder_version(spark: SparkSession, folder: str) -> tuple:
    """Path, size and time of change of every file below `folder`: another tuple once any input has changed."""
    fs, hpath = _fs_and_path(spark, folder)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def _is_empty_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    status = fs.getFileStatus(hpath)
    return (not status.isDirectory()) and status.getLen() == 0


def table_path(spark: SparkSession, folder: str, table: str) -> str | None:
    """The file or directory holding `table` in `folder`, Parquet first, or None."""
    for suffix in (".parquet", ".csv", ""):
        candidate = f"{folder.rstrip('/')}/{table}{suffix}"
        if path_exists(spark, candidate):
            return candidate
    return None


def cast_declared(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns named in `schema` to their declared type; others pass through.

    Text that does not parse as the declared number becomes NULL.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name, dtype in df.dtypes:
        target = declared.get(name)
        if target is None or dtype == target.simpleString():
            cols.append(F.col(name))
        elif target.simpleString() == "bigint" and dtype == "string":
            # Whole numbers are read as they stand: as doubles, long keys would lose their last digits.
            as_long = F.coalesce(F.trim(name).try_cast("bigint"), truncate_long(as_number(name, StringType())))
            cols.append(F.when(F.col(name).rlike(DECIMAL_TEXT), as_long).alias(name))
        elif target.simpleString() == "double" and dtype == "string":
            cols.append(F.when(F.col(name).rlike(DECIMAL_TEXT) | F.lower(F.trim(name)).isin("nan"), F.col(name).try_cast("double")).alias(name))
        else:
            cols.append(F.col(name).try_cast(target).alias(name))
    return df.select(cols)


def _records_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether quoted fields hold line breaks; raises, naming the files, where a quote never closes.

    Quotes come in pairs, also escaped ones, so an odd number in a file leaves one open. Files whose
    lines each hold whole pairs can be split and read in parallel.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    breaks = (quotes % 2 == 1) | F.col("value").rlike("\\r[^\\r]")
    files = (spark.read.text(path, lineSep="\n").groupBy(F.col("_metadata.file_path").alias("file"))
             .agg((F.sum(quotes) % 2 == 1).alias("open"), F.bool_or(breaks).alias("breaks")))
    state = files.agg(F.bool_or("breaks").alias("breaks"), F.count_if("open").alias("broken"),
                      F.min(F.when(F.col("open"), F.col("file"))).alias("first")).first()
    if state["broken"]:
        others = f" and in {state['broken'] - 1} more files" if state["broken"] > 1 else ""
        raise ValueError(f"a quote never closes in {state['first']}{others}")
    return bool(state["breaks"])


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """The rows of a CSV file or folder with a header; lines with too few fields end in missing values.

    Line breaks inside quotes stay as they are, but in files with Windows line ends they become plain ones.
    """
    options = {"header": True, "escape": '"', "mode": "PERMISSIVE", "multiLine": _records_span_lines(spark, path)}
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line and not first_line["value"].endswith("\r"):
        options["lineSep"] = "\n"
    names = spark.read.csv(path, inferSchema=False, **options).columns
    if not names:
        return spark.createDataFrame([], schema) if schema is not None else spark.createDataFrame([], StructType([]))
    text = StructType([StructField(c, StringType()) for c in [*names, _RAW]])
    raw = spark.read.schema(text).csv(path, columnNameOfCorruptRecord=_RAW, **options)
    # Spark keeps the text of records that have another number of fields than the header.
    commas = F.length(F.regexp_replace(F.regexp_replace(_RAW, '"[^"]*"', ""), "[^,]", ""))
    failure = F.raise_error(F.concat(F.lit("more fields than the header in "), F.col("_metadata.file_path"), F.lit(": "), F.substring(_RAW, 1, 200)))
    # The condition names every column, since Spark doesn't count the fields of records that it reads in part.
    every = F.length(F.concat_ws("", *(F.col(f"`{c}`") for c in names))) >= 0
    whole = F.when(commas >= len(names), failure.cast("boolean")).otherwise(every)
    nulled = raw.where(whole).select([F.when(~F.col(f"`{c}`").isin(*NA_TOKENS), F.col(f"`{c}`")).alias(c) for c in names])
    return cast_declared(nulled, schema) if schema is not None else nulled


def load_table(spark: SparkSession, folder: str, table: str, required: bool = True, as_delivered: bool = False) -> DataFrame | None:
    """Read one table from `folder` with its declared types, or those of its Parquet files when `as_delivered`.

    A zero-byte file gives an empty table with the declared columns. A missing
    table raises FileNotFoundError when `required`, else returns None.
    """
    path = table_path(spark, folder, table)
    try:
        schema = declared_schema(table)
    except KeyError:
        schema = None
    if path is None:
        if required:
            raise FileNotFoundError(f"table {table} not found in {folder}")
        return None
    if _is_empty_file(spark, path):
        if schema is None:
            raise ValueError(f"table {table} at {path} is empty and has no declared schema")
        return spark.createDataFrame([], schema)
    if path.endswith(".csv"):
        return read_csv_table(spark, path, schema)
    df = spark.read.parquet(path)
    return cast_declared(df, schema) if schema is not None and not as_delivered else df


def load_dataset(
    spark: SparkSession, folder: str, tables: tuple[str, ...] = DATASET_TABLES, optional: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """Read several tables at once; one error names every missing required table."""
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"data folder {folder} does not exist")
    found: dict[str, DataFrame] = {}
    missing = []
    for table in tables:
        df = load_table(spark, folder, table, required=False)
        if df is None:
            if table not in optional:
                missing.append(table)
        else:
            found[table] = df
    if missing:
        raise FileNotFoundError(f"missing tables in {folder}: {', '.join(missing)}")
    return found


def dataset_sizes(spark: SparkSession, folder: str, tables: tuple[str, ...] = DATASET_TABLES) -> DataFrame:
    """One row per table: table_name, row_count (rows as delivered), column_count.

    Each count is a metadata-friendly `count()` over its own scan; the small
    per-table rows are then combined, so nothing but counts reaches the driver.
    """
    data = load_dataset(spark, folder, tables)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in data.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
