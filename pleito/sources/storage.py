"""Stored layers, the catalog and flat-file exports.

A *layer* lives under a root path as immutable version folders
(``v<time>-<id>``).  A write goes to a new version folder; Spark's output
committer marks a finished job with ``_SUCCESS``, and readers take the newest
version that carries the marker.  So a rerun replaces the visible contents,
never appends, and a write that fails midway leaves the previous version in
place.  Nothing is deleted: old versions stay until an operator removes
them, as with table formats that keep history.

Catalog tables are external: they point at a layer's current version folder,
and publishing a new version repoints them (re-registering when the columns
changed), so readers by name see exactly the new data.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"
_VERSION_RE = re.compile(r"^v\d{16}-[0-9a-f]{8}$")
EXPORT_FORMATS = ("csv", "parquet")


class LayerNotFoundError(FileNotFoundError):
    """No committed version exists under a layer root."""


# Scratch and shared folders ----------------------------------------------

def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and streaming checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder, which is then set as its checkpoint folder; a cluster session
    without the setting is an error, because a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pleito-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# Hadoop file system helpers -----------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root`` that carry a commit marker.

    One glob over ``root/*/_SUCCESS`` instead of a probe per folder, so the
    cost stays one listing call on object stores however long the history.
    """
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, root)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/{SUCCESS_MARKER}")
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return [st.getPath().getParent().getName() for st in found]


# Versioned layers ----------------------------------------------------------

def _new_version_name() -> str:
    return f"v{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a layer, oldest first."""
    names = sorted(n for n in committed_folders(spark, root) if _VERSION_RE.match(n))
    return [f"{root.rstrip('/')}/{n}" for n in names]


def current_version(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed version of a layer, or ``root`` itself if it holds a plain table.

    A plain table is a file, or a folder with files or partitions of its own,
    as other tools write them.
    """
    versions = committed_versions(spark, root)
    if versions:
        return versions[-1]
    fs, path = _fs(spark, root)
    if fs.exists(path):
        names = [st.getPath().getName() for st in fs.listStatus(path)]
        if any(not n.startswith(("_", ".")) and not _VERSION_RE.match(n) for n in names):
            return root
    raise LayerNotFoundError(f"no committed version and no table under {root}")


def write_layer(df: DataFrame, root: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as a new version of the layer at ``root``; return its folder.

    The version becomes visible only once Spark commits the job, so readers
    never see a partial or mixed result.
    """
    path = f"{root.rstrip('/')}/{_new_version_name()}"
    writer = df.write.format(fmt).mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_layer(spark: SparkSession, root: str, fmt: str = "parquet",
               schema: T.StructType | None = None, **options) -> DataFrame:
    """Read the current version of the layer at ``root``."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(current_version(spark, root))


# Catalog ---------------------------------------------------------------------

def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if it does not exist (without switching to it)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether a (qualified) table name resolves; a missing database means no."""
    db, _, _ = name.rpartition(".")
    if db and not spark.catalog.databaseExists(db):
        return False
    return spark.catalog.tableExists(name)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Register an external table at ``location`` with all its partitions; a no-op if it already exists."""
    if not table_exists(spark, name):
        spark.sql(f"CREATE TABLE {_quote(name)} USING {fmt} LOCATION {_literal(location)}")
        find_partitions(spark, name)


def find_partitions(spark: SparkSession, name: str) -> bool:
    """Make the catalog know all partitions at the table's location; false if it has none."""
    partitioned = any(c.isPartition for c in spark.catalog.listColumns(name))
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return partitioned


def repoint_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Point an existing table at ``location``, re-registering if the columns differ or it has partitions.

    Cached metadata and files are refreshed, so readers by name see the new
    location's rows and columns, never stale ones.  A new registration is
    complete before it takes the old one's name.
    """
    new_schema = spark.read.format(fmt).load(location).schema
    partitioned = any(c.isPartition for c in spark.catalog.listColumns(name))
    if partitioned or spark.table(name).schema != new_schema:
        staged = f"{name}__{uuid.uuid4().hex[:8]}"
        register_table(spark, staged, location, fmt)
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.sql(f"ALTER TABLE {_quote(staged)} RENAME TO {_quote(name)}")
    else:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_literal(location)}")
    spark.catalog.refreshTable(name)


def publish(spark: SparkSession, df: DataFrame, name: str, root: str,
            fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new layer version and point table ``name`` at it.

    Creates the database when missing.  Returns the version folder.
    """
    path = write_layer(df, root, fmt, partition_by)
    point_table(spark, name, path, fmt)
    return path


def replace_partitions(spark: SparkSession, df: DataFrame, name: str, location: str, by: str) -> None:
    """Replace only the partitions of table ``name`` (by column ``by``) that ``df`` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(location)
    point_table(spark, name, location)


def point_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Make table ``name`` resolve to ``location``: register it, or repoint it if it exists.

    Creates the database when missing.
    """
    db, _, _ = name.rpartition(".")
    if db:
        ensure_database(spark, db)
    if table_exists(spark, name):
        repoint_table(spark, name, location, fmt)
    else:
        register_table(spark, name, location, fmt)
        spark.catalog.refreshTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name."""
    return spark.table(name)


def load_layer(spark: SparkSession, name: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Read a layer by catalog name, else from its storage root.

    Only a missing table or database triggers the fallback; any other error
    (unreadable files, permissions) propagates.
    """
    if table_exists(spark, name):
        return spark.table(name)
    return read_layer(spark, root, fmt)


def sql_select_all(spark: SparkSession, name: str) -> DataFrame:
    """``SELECT *`` from a qualified table name through SQL."""
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": name})


# Flat-file exports --------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    # Spark trims values on write by default; names with trailing spaces must survive.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Columns are checked against the header: a file with other columns, or in another order, is refused.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE", "enforceSchema": "false"}


def money_as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Money as plain decimal text with two places; NaN and null become null."""
    return df.withColumns({
        c: F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(
            F.col(c).try_cast(T.DecimalType(38, 2))).cast("string")
        for c in cols
    })


def export_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of a UTF-8 CSV folder with a header; return it.

    Fields holding commas, quotes or line breaks are quoted with doubled
    inner quotes; null and empty text are written as empty fields.  A failed
    write raises and leaves any previous version in place.
    """
    return write_layer(df, root, "csv", **CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             corrupt_column: str | None = None) -> DataFrame:
    """Read a CSV folder written by :func:`export_csv` with a declared schema.

    With ``corrupt_column``, records that do not fit the schema keep their raw
    text in that column instead of failing the read.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if corrupt_column:
        schema = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def export(df: DataFrame, root: str, fmt: str, max_rows: int | None = None,
           order_by: list[str] | None = None) -> str:
    """Export at most ``max_rows`` rows in ``fmt`` (``csv`` or ``parquet``, any case).

    An unknown format raises before anything is written.  With a cap, the
    first rows in ``order_by`` order are written; the cap is applied after a
    distributed sort, so only the ``max_rows`` kept rows meet in one place.
    """
    fmt_l = fmt.lower()
    if fmt_l not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {EXPORT_FORMATS}")
    if max_rows is not None:
        if max_rows < 0:
            raise ValueError("max_rows must be >= 0")
        if order_by:
            df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
        df = df.limit(max_rows)
    if fmt_l == "csv":
        return export_csv(df, root)
    return write_layer(df, root, "parquet")


__all__ = [
    "LayerNotFoundError",
    "committed_versions",
    "current_version",
    "ensure_database",
    "export",
    "export_csv",
    "load_layer",
    "money_as_text",
    "new_folder",
    "publish",
    "read_csv",
    "read_layer",
    "register_table",
    "repoint_table",
    "scratch_root",
    "table_exists",
    "write_layer",
]
