"""File and database sources: CSV with a header, JSON records, column-oriented JSON, JDBC ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType


#: Stands for quoted empty text while a CSV file is read, which Spark would take for null. A private-use character.
EMPTY_TEXT = "\ue000"


def read_csv_table(spark: SparkSession, path: str, schema: StructType, null_values: Sequence[str] = ()) -> DataFrame:
    """CSV files whose first line is the header, read with a declared schema.

    Quoted fields may span lines. The header must name the schema's columns in order; an
    unnamed column is called ``_c`` and its place there. A record with missing or extra
    fields, or a value of another type, stops the job. An empty field is null, and a quoted
    empty one is empty text. ``null_values`` lists further text markers that mean missing.
    """
    options = {"header": "true", "multiLine": "true", "escape": '"'}
    names = spark.read.options(**options).csv(path).columns
    if names != schema.fieldNames():
        raise ValueError(f"{path} has the columns {names}, not {schema.fieldNames()}")
    # Without column pruning, every record is checked in full.
    df = spark.read.schema(schema).options(
        **options, emptyValue=EMPTY_TEXT, mode="FAILFAST", columnPruning="false").csv(path)
    markers = list(null_values)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, F.lit("")).when(~F.col(c).isin(markers), F.col(c)) for c in text})


def read_json_records(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """JSON records: one record (or one array of records) per line, splittable across tasks.

    Pass ``multi_line=True`` for files holding one pretty-printed array or record; each
    such file is then read whole by one task. A record that is cut off or not JSON stops the job.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", str(multi_line).lower()).json(path)


def read_column_json(spark: SparkSession, path: str, columns: Sequence[str], label: str = "row_label") -> DataFrame:
    """Column-oriented JSON: each file is ``{column: {row label: value}}``; one row per file and label.

    Each file is read whole, so a file is one task and the work spreads by file count. Its rows
    are put together within that task: every column's cells are sorted by label and brought to
    the same labels, so that nothing is shuffled. Values arrive as text.
    Columns missing from a file are null. A file that is not such an object stops the job,
    with its name.
    """
    cells_type = MapType(StringType(), MapType(StringType(), StringType()))
    cell = "struct<key:string,value:string>"
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"), F.coalesce(F.from_json("value", cells_type), F.raise_error(
            F.concat(F.lit("not column-oriented JSON: "), F.col("_metadata.file_path")))).alias("_m"))
    labels = F.array_distinct(F.flatten(F.transform(F.map_values("_m"), lambda m: F.coalesce(F.map_keys(m), F.array().cast("array<string>")))))
    blank = F.transform(F.sort_array(labels), lambda x: F.struct(x.alias("key"), F.lit(None).cast("string").alias("value")).cast(cell))
    files = files.withColumn("_blank", blank)

    def last_of_each_label(cells: Column) -> Column:
        beside = F.arrays_zip(cells.alias("own"), F.slice(cells, 2, F.size(cells)).alias("next"))
        return F.transform(F.filter(beside, lambda x: ~x["own"]["key"].eqNullSafe(x["next"]["key"])), lambda x: x["own"]["value"])

    def values(column: str) -> Column:
        # An empty cell for every label sorts before the label's own one, and is left where there is none.
        found = F.flatten(F.transform(F.filter(F.map_entries("_m"), lambda e: (e["key"] == column) & e["value"].isNotNull()),
                                      lambda e: F.map_entries(e["value"]).cast(f"array<{cell}>")))
        return F.transform(F.array(F.sort_array(F.concat("_blank", found))), last_of_each_label)[0]

    rows = F.arrays_zip(F.col("_blank.key").alias(label), *[values(c).alias(c) for c in columns])
    return files.select("source_file", F.inline(rows))


def read_jdbc_in_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """A whole database table read in parallel ranges of a numeric column.

    The column's bounds come from one small query; Spark then issues ``partitions``
    range queries, each read by its own task. Rows outside the bounds (added since) land in
    the first or last range, so nothing is missed.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)


def fitted_text_widths(df: DataFrame, declared: dict[str, int] | None = None) -> dict[str, int]:
    """Width of every text column: its declared width, else its longest value (at least 1).

    One aggregate pass; only one number per column reaches the driver.
    """
    declared = declared or {}
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    measure = [c for c in text if c not in declared]
    measured = df.agg(*[F.max(F.length(c)).alias(c) for c in measure]).first() if measure else None
    widths = {c: declared[c] for c in text if c in declared}
    for c in measure:
        widths[c] = max(int(measured[c] or 0), 1)
    return widths


def jdbc_column_types(widths: dict[str, int]) -> str:
    """The ``createTableColumnTypes`` option giving each text column its VARCHAR width."""
    return ", ".join(f"{column} VARCHAR({width})" for column, width in widths.items())


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                     declared_widths: dict[str, int] | None = None) -> None:
    """Create or replace a database table from a DataFrame, text columns sized to fit.

    Values longer than a declared width make the database reject the write, so check
    widths (``operators.checks.width_violations``) before calling this.
    """
    widths = fitted_text_widths(df, declared_widths)
    writer = df.write.mode("overwrite").option("truncate", "false")
    if widths:
        writer = writer.option("createTableColumnTypes", jdbc_column_types(widths))
    writer.jdbc(url, table, properties=dict(properties or {}))
