"""File readers and writers: plan and branch CSVs, the lead CSV delivery, written tables.

Writes replace their target folder (``mode("overwrite")``), so rerunning a stopped job replaces
its output instead of appending a second copy.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.session import materialize
from leadforge.sources.tables import SCHEMAS, read_table, table_path

#: Options that keep values as they are: blanks at the ends, line breaks and quotes, which are doubled.
CSV = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "multiLine": True}


def read_csv_table(spark: SparkSession, path: str, name: str, without: tuple[str, ...] = ()) -> DataFrame:
    """Read a CSV file of input table ``name``, whose columns are found by their header, in any order.

    Fails if a column is missing or a value does not fit its declared type. Quoted empty text
    stays empty; nothing between two commas is null. Columns in ``without`` are not expected.
    """
    texts = spark.read.csv(path, header=True, mode="FAILFAST", nullValue="\0", **CSV)
    fields = [f for f in SCHEMAS[name].fields if f.name not in without]
    if missing := [f.name for f in fields if f.name not in texts.columns]:
        raise ValueError(f"{path}: no column {', '.join(missing)}")

    def typed(field: T.StructField) -> Column:
        text = F.col(field.name)
        value = text.try_cast(field.dataType)
        fits = value.isNotNull()
        if isinstance(field.dataType, T.DecimalType):  # a cast rounds what has too many decimals
            fits &= F.coalesce(text.try_cast(T.DecimalType(38, 18)) == value, F.lit(False))
        misfit = F.raise_error(F.concat(F.lit(f"{name}.{field.name} does not fit {field.dataType.simpleString()}: "), text))
        return F.when(text.isNotNull() & ~fits, misfit.cast(field.dataType)).otherwise(value).alias(field.name)

    return texts.select(*map(typed, fields))


def read_region_plan(spark: SparkSession, path: str) -> DataFrame:
    """The planners' file, one CSV file without ``plan_row``: that is a row's place in its region, from 1."""
    rows = read_csv_table(spark, path, "region_plan", without=("plan_row",)).withColumn("_place", F.monotonically_increasing_id())
    place = F.row_number().over(Window.partitionBy("region_id").orderBy("_place"))
    return rows.withColumn("plan_row", place).select(*SCHEMAS["region_plan"].names)


def read_branches(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, "branches")


def import_plan_files(spark: SparkSession, plan: str, branches: str, folder: str) -> DataFrame:
    """Load the plan and branch CSV files into ``folder``'s tables, which campaigns read; returns the plan."""
    write_table(read_region_plan(spark, plan), table_path(folder, "region_plan"))
    write_table(read_branches(spark, branches), table_path(folder, "branches"))
    return read_table(spark, folder, "region_plan")


def flat_for_csv(df: DataFrame) -> DataFrame:
    """Turn nested columns (arrays, structs, maps) into JSON text; CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.when(F.col(f.name).isNotNull(), F.to_json(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> bool:
    """Write ``df`` as CSV with a header row and no index column; returns whether it had rows.

    An empty ``df`` writes nothing, unless ``path`` holds an earlier delivery: that is replaced by a
    file with the header alone. ``single_file`` coalesces to one part file, meant for deliveries of
    bounded size (a month's leads are capped by the budget). The rows are computed before that, by many
    tasks, so the one task that writes the file reads no more than them.
    """
    flat = materialize(flat_for_csv(df)) if single_file else flat_for_csv(df)
    filled = not flat.isEmpty()
    if filled or _exists(df.sparkSession, path):
        out = flat.coalesce(1) if single_file else flat
        out.write.mode("overwrite").options(header=True, **{k: v for k, v in CSV.items() if k != "multiLine"}).csv(path)
    return filled


def deliver_campaign(leads: DataFrame, fill: DataFrame, out_root: str, month: str) -> str:
    """Write one month's lead list and its fill report under ``out_root/month=<month>/``.

    Both are replaced on a rerun. For a report of the very rows delivered, build ``leads`` and
    ``fill`` from one materialized campaign.
    """
    folder = os.path.join(out_root, f"month={month}")
    write_csv(leads, os.path.join(folder, "leads"))
    write_csv(fill, os.path.join(folder, "fill_report"))
    return folder


def _last_version(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).agg(F.max("version")).first()[0] if _exists(spark, path) else 0


def last_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of a table written by ``append_version``; None if there is none."""
    last = _last_version(spark, path)
    return spark.read.parquet(os.path.join(path, f"version={last}")) if last else None


def append_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as the next version of the table at ``path``."""
    df.write.parquet(os.path.join(path, f"version={_last_version(df.sparkSession, path) + 1}"))


def write_table(df: DataFrame, path: str) -> None:
    """Write an intermediate table (Parquet) that later jobs read."""
    df.write.mode("overwrite").parquet(path)
