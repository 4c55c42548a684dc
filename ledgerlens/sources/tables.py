"""Reading and writing tables.

Readers declare their schemas and match columns by name, so a file's column
order never matters and unknown columns pass through. Writers put results on
the shared storage the session names; paths always come from the caller.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.expressions import nan_to_null
from ledgerlens.schema import DOUBLE_COLUMNS, firm_years_schema


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def file_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Column names as stored in the file (no data is read beyond the footer or header)."""
    if fmt == "csv":
        return spark.read.option("header", True).csv(path).columns
    return spark.read.format(fmt).load(path).columns


def read_firm_years(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw firm-year delivery with its declared types, columns matched by name.

    Expected columns the file lacks come back as NULL (validation reports them);
    columns the schema does not know are kept after the declared ones.
    """
    schema = firm_years_schema()
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extras = [F.col(c) for c in raw.columns if c not in {f.name for f in schema.fields}]
    return raw.select(*cols, *extras)


def normalize_missing(df: DataFrame, columns=DOUBLE_COLUMNS) -> DataFrame:
    """NaN cells of the given double columns become NULL; infinities are kept."""
    present = set(df.columns)
    return df.withColumns({c: nan_to_null(c) for c in columns if c in present})


FEATURE_CATALOG_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feature_group", T.StringType()),
    T.StructField("direction", T.StringType()),
])


def read_feature_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in FEATURE_CATALOG_SCHEMA.fields])


def catalog_features(catalog: DataFrame, feature_set: str) -> list[str]:
    """Feature names of one set in slot order (the catalog is a fixed, small table)."""
    rows = (catalog.filter(F.col("feature_set") == feature_set)
            .select("feature", "position").distinct().orderBy("position").collect())
    return [r["feature"] for r in rows]


def catalog_groups(catalog: DataFrame, feature_set: str) -> DataFrame:
    return (catalog.filter(F.col("feature_set") == feature_set)
            .select("feature", "feature_group", "direction", "position").distinct())


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Writes a table; CSV gets a header row, Parquet may be partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", True)
    w.format(fmt).save(path)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: spark.checkpoint.dir, or the SQL warehouse where all runs on one machine."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("name a shared folder for job outputs in spark.checkpoint.dir")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's outputs."""
    return f"{storage_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of each file under a folder; differs once any of them changes."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder; callers pass only folders they wrote themselves in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes a result once to a fresh place in the shared folder and reads it back.

    Later jobs then start from the written table instead of recomputing its
    lineage, and a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
