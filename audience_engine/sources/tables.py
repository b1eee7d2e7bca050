"""Table access: named Parquet tables, schema checks, keyed and dated tables.

Tables live as Parquet folders below a base folder (a local path, HDFS or an
object store).  Writes never overwrite a path a plan may still be reading:
keyed tables keep numbered versions of their buckets and readers pick the
newest complete one; dated reports overwrite only the partitions of the dates
they write.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# The declared schema of the ad log as collectors deliver it.
ADLOG_DDL = (
    "log_id bigint, sessionid string, ts timestamp, recv_ts timestamp, ip string, client bigint, "
    "appname string, region string, city string, longitude double, latitude double, "
    "requestmode bigint, processnode bigint, adplatformproviderid bigint, iseffective bigint, "
    "isbilling bigint, isbid bigint, iswin bigint, adorderid bigint, adcreativeid bigint, "
    "winprice double, adpayment double, adspacetype bigint, channelid string, keywords string, "
    "sex string, age string, imei string, imeimd5 string, imeisha1 string, mac string, "
    "macmd5 string, macsha1 string, openudid string, openudidmd5 string, openudidsha1 string, "
    "idfa string, idfamd5 string, idfasha1 string"
)


def schema_from_ddl(ddl: str) -> StructType:
    """A flat ``name type, ...`` list of atomic columns as a StructType."""
    kinds = {"bigint": LongType(), "string": StringType(), "timestamp": TimestampType(),
             "double": DoubleType(), "int": IntegerType(), "date": DateType()}
    fields = []
    for item in ddl.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


ADLOG_SCHEMA = schema_from_ddl(ADLOG_DDL)

AREA_DICT_DDL = "geo_hash string, area string, updated_at timestamp"
GEO_RESPONSES_DDL = (
    "geo_hash string, req_lon double, req_lat double, fetched_at timestamp, http_status int, body string"
)
PROFILE_DDL = (
    "main_id string, ids array<struct<kind:string,value:string>>, "
    "tags array<struct<tag:string,weight:double>>, updated_at timestamp"
)


# The column that names a stored row's bucket.
BUCKET = "key_bucket"


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """Scan a named table; ``None`` when it does not exist (jobs then skip)."""
    try:
        return spark.read.parquet(table_path(base, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def require_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    df = read_table(spark, base, name)
    if df is None:
        raise FileNotFoundError(f"table {name} not found under {base}")
    return df


def check_schema(df: DataFrame, declared: StructType) -> DataFrame:
    """Fail before anything is written when a declared column is missing or retyped.

    Returns the declared columns in declared order; extra columns are dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name].simpleString() != field.dataType.simpleString():
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def check_files(spark: SparkSession, files: Sequence[str], declared: StructType) -> None:
    """Fail when any one file lacks or retypes a declared column.

    A table's own schema comes from one of its files, and Spark fills columns
    that others lack with NULL.  Footers are read by tasks, several at a time.
    """
    def check(file: str) -> None:
        try:
            check_schema(spark.read.parquet(file), declared)
        except SchemaMismatch as error:
            raise SchemaMismatch(f"{file}: {error}") from None

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, map(unquote, files)))


def log_records(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record of the ad log: repeated deliveries collapse by ``log_id``.

    Copies of a record are exact, so a distinct over the selected columns
    (``log_id`` included) keeps one row per record.  Unlike keeping the first
    row per ``log_id``, which sorts every row, this is a hash aggregation that
    also drops copies inside each task before the shuffle; selecting the
    needed columns first keeps that shuffle narrow.
    """
    if columns is not None:
        wanted = ["log_id"] + [c for c in columns if c != "log_id"]
        log = log.select(*wanted)
    return log.distinct()


class KeyViolation(ValueError):
    """A stored table would hold a NULL or repeated primary key."""


def check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a key column is NULL or a key repeats.

    One aggregation by key, combined inside each task first; only the count
    of offending keys reaches the driver.
    """
    if not keys:
        return
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if df.where(null_key).limit(1).count():
        raise KeyViolation(f"NULL in key {list(keys)}")
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    if repeated.limit(1).count():
        raise KeyViolation(f"repeated key {list(keys)}")


def conform_table(df: DataFrame, schema: StructType, keys: Sequence[str] = (),
                  check: bool = True) -> DataFrame:
    """Give a result its declared columns and types, and check its key."""
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if check:
        check_keys(out, keys)
    return out


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys are all non-NULL, and the rejected rest."""
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    return df.where(ok), df.where(~ok)


# -- file-system helpers (Hadoop FileSystem, so any cluster store works) -----

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


class KeyedTable:
    """A table keyed by columns and stored in buckets of keys.

    Rows lie in ``buckets`` folders by a hash of their key.  A change writes a
    new version of the buckets it touches, next to the old ones, and last of
    all the version's list of current folders.  A version counts once Spark's
    commit has marked that list as complete, so readers never see a
    half-written table and no write touches a file that a running plan reads.
    With many more buckets than changed rows, a change writes a small part of
    the table only.  One writer at a time is assumed.

    The columns, their types and the key are stored with the table, and every
    later write is checked against them.  With ``check``, which is stored too,
    keys may not be NULL or repeat.

    ``keep`` removes what the newest ``keep`` versions don't use any more, as
    far as this object wrote it; :meth:`unused_folders` lists the rest.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], check: bool = False,
                 buckets: int = 16, keep: int | None = None):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.check = check
        self.buckets = buckets
        self.keep = keep
        self._own_folders: set[str] = set()

    def _version_dir(self, version: int) -> str:
        return os.path.join(self.root, f"v={version:08d}")

    def _versions(self, complete: bool = True) -> list[int]:
        versions = sorted(int(name[2:]) for name in list_children(self.spark, self.root) if name.startswith("v="))
        if not complete:
            return versions
        return [v for v in versions if path_exists(self.spark, os.path.join(self._version_dir(v), "table", "_SUCCESS"))]

    def current_version(self) -> int | None:
        return max(self._versions(), default=None)

    def _contents(self, version: int) -> dict:
        """What is stored with a version: its schema, key, number of buckets, and the folder of each bucket."""
        return json.loads(self.spark.read.text(os.path.join(self._version_dir(version), "table")).first()[0])

    def _rows(self, contents: dict, buckets: Sequence[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(contents["schema"])
        folders = [os.path.join(self.root, folder) for bucket, folder in contents["folders"].items()
                   if buckets is None or int(bucket) in buckets]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self) -> DataFrame | None:
        version = self.current_version()
        return None if version is None else self._rows(self._contents(version))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def state(self) -> dict:
        """The small facts last stored with the table."""
        version = self.current_version()
        return {} if version is None else self._contents(version)["state"]

    def _store(self, df: DataFrame, buckets: int, kept: dict[str, str], check: bool, state: dict) -> int:
        """Write rows as new buckets, next to the folders that are kept."""
        # A write that failed leaves its folder; its number isn't used again.
        version = max(self._versions(complete=False), default=0) + 1
        folder = self._version_dir(version)
        rows = df.withColumn(BUCKET, self._bucket(buckets)).repartition(BUCKET)
        rows.write.mode("errorifexists").partitionBy(BUCKET).parquet(os.path.join(folder, "rows"))
        written = {name.split("=")[1]: os.path.join(os.path.basename(folder), "rows", name)
                   for name in list_children(self.spark, os.path.join(folder, "rows")) if name.startswith(f"{BUCKET}=")}
        contents = {"schema": df.schema.jsonValue(), "keys": self.keys, "check": check, "buckets": buckets,
                    "folders": kept | written, "state": state}
        self.spark.createDataFrame([(json.dumps(contents),)], "value string").coalesce(1).write.text(os.path.join(folder, "table"))
        self._own_folders |= set(written.values())
        if self.keep is not None:
            for unused in self._own_folders & set(self.unused_folders(self.keep)):
                fs, path = _fs(self.spark, os.path.join(self.root, unused))
                fs.delete(path, True)
                self._own_folders.remove(unused)
        return version

    def unused_folders(self, keep: int = 1) -> list[str]:
        """The bucket folders below ``root`` that the newest ``keep`` versions don't read."""
        versions = self._versions()
        used = {folder for v in versions[-keep:] for folder in self._contents(v)["folders"].values()}
        rows = [(os.path.basename(self._version_dir(v)), "rows") for v in versions]
        return [found for v, part in rows for name in list_children(self.spark, os.path.join(self.root, v, part))
                if name.startswith(f"{BUCKET}=") and (found := os.path.join(v, part, name)) not in used]

    def _conform(self, df: DataFrame, contents: dict | None) -> tuple[DataFrame, bool]:
        """The rows in the stored columns, and whether their keys must be checked."""
        check = self.check
        if contents is not None:
            if contents["keys"] != self.keys:
                raise SchemaMismatch(f"the table's key is {contents['keys']}, not {self.keys}")
            declared = StructType.fromJson(contents["schema"])
            extra = [c for c in df.columns if c not in declared.fieldNames()]
            if extra:
                raise SchemaMismatch(f"columns {extra} aren't in the table")
            df, check = check_schema(df, declared), check or contents["check"]
        if check:
            check_keys(df, self.keys)
        return df, check

    def replace(self, df: DataFrame, new_columns: bool = False, state: dict | None = None) -> int:
        """Store ``df`` as the new content of the table; returns its version.

        ``new_columns`` lets it have other columns than before.  ``state``
        holds small facts in JSON, e.g. how far a job got; they count from the
        same moment as the rows, and upserts keep them.
        """
        version = self.current_version()
        df, check = self._conform(df, None if version is None or new_columns else self._contents(version))
        return self._store(df, self.buckets, {}, check, state or {})

    def upsert(self, rows: DataFrame) -> int:
        """New rows replace stored rows with the same key; the others stay.

        ``rows`` must hold at most one row per key.  Only their buckets are
        read and written.
        """
        version = self.current_version()
        if version is None:
            return self.replace(rows)
        contents = self._contents(version)
        rows, check = self._conform(rows.persist(), contents)
        touched = {r[0] for r in rows.select(self._bucket(contents["buckets"])).distinct().collect()}
        if touched:
            old = self._rows(contents, touched)
            # Keys may be NULL (a group of unknown region, say): match them NULL-safely.
            fresh = rows.select(*[F.col(k).alias(f"__new_{k}") for k in self.keys])
            same = reduce(and_, [old[k].eqNullSafe(fresh[f"__new_{k}"]) for k in self.keys])
            merged = old.join(fresh, same, "left_anti").unionByName(rows)
            kept = {b: folder for b, folder in contents["folders"].items() if int(b) not in touched}
            version = self._store(merged, contents["buckets"], kept, check, contents["state"])
        rows.unpersist()
        return version


def write_dated_report(df: DataFrame, path: str, run_date: str, date_column: str = "report_date") -> None:
    """Store one run date's report; a rerun replaces only that date's folder, also by an empty report."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"{date_column}={run_date}"))


def write_report_days(df: DataFrame, path: str, days: Sequence[str], date_column: str = "report_date") -> None:
    """Store the reports of several dates at once; ``days`` without rows get an empty report, other dates stay."""
    (df.repartition(date_column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_column).parquet(path))
    filled = {str(r[0]) for r in df.select(date_column).distinct().collect()}
    for name in list_children(df.sparkSession, path):
        day = name.removeprefix(f"{date_column}=")
        if day in days and day not in filled:
            write_dated_report(df.where("false").drop(date_column), path, day, date_column)


def read_dated_report(spark: SparkSession, path: str, run_date: str | None = None,
                      date_column: str = "report_date", schema: StructType | None = None) -> DataFrame:
    """Read a dated report, optionally one date.  ``schema`` lets an empty report be read."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    if run_date is not None:
        df = df.where(F.col(date_column) == F.lit(run_date).cast("date"))
    return df
