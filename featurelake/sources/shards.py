"""Sharded SQLite and GeoPackage files as a Spark data source.

Writing: every task writes its rows into one SQLite file staged under
``<path>/_staging/<job>/``; nothing is visible until the job commits, when the
staged files are renamed to ``<prefix>_NNN.db`` (or ``.gpkg``). A failed or
aborted job removes only its own staged files, so a failed attempt never
leaves a partial shard. ``append`` numbers new shards after the existing
ones; ``overwrite`` replaces the prefix's shards (stale higher-numbered
shards are replaced by empty ones rather than left with old rows).

Reading: one input partition per shard, so a folder of shards reads as one
distributed table. Nested values are stored as JSON text and binary values
as BLOBs; :func:`read_sqlite_shards` turns them back when given the schema.

SQLite needs a POSIX file system path (a local disk in tests, a shared
mount on a cluster); object-store URIs are not supported.
"""

from __future__ import annotations

import glob
import os
import re
import sqlite3
import struct
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from featurelake.session import local_path

_DECLARED = {
    T.LongType: "BIGINT", T.IntegerType: "INT", T.ShortType: "INT", T.ByteType: "INT",
    T.DoubleType: "DOUBLE", T.FloatType: "DOUBLE", T.StringType: "TEXT", T.BinaryType: "BLOB",
    T.BooleanType: "BOOLEAN", T.TimestampType: "TIMESTAMP", T.TimestampNTZType: "TIMESTAMP",
    T.DateType: "DATE",
}
_SPARK_OF_DECLARED = {
    "BIGINT": "bigint", "INTEGER": "bigint", "INT": "int", "DOUBLE": "double", "REAL": "double",
    "TEXT": "string", "BLOB": "binary", "BOOLEAN": "boolean", "TIMESTAMP": "string", "DATE": "string",
    "POINT": "binary", "LINESTRING": "binary", "POLYGON": "binary", "MULTIPOINT": "binary",
    "MULTILINESTRING": "binary", "MULTIPOLYGON": "binary", "GEOMETRYCOLLECTION": "binary", "GEOMETRY": "binary",
}
_GPKG_APPLICATION_ID = 0x47504B47
_GPKG_USER_VERSION = 10200
_BATCH_ROWS = 10_000


def stored_type(dt: T.DataType) -> T.DataType:
    """Spark type of a column as a shard stores it: nested and time values become text."""
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType, T.TimestampType, T.TimestampNTZType, T.DateType)):
        return T.StringType()
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        return T.IntegerType()
    if isinstance(dt, T.FloatType):
        return T.DoubleType()
    return dt


def stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, stored_type(f.dataType), True) for f in schema.fields])


def to_storable(df: DataFrame) -> DataFrame:
    """Nested values to JSON text and times to ISO text, ready for a shard."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            c = c.cast("string")
        exprs.append(c.cast(stored_type(f.dataType)).alias(f.name))
    return df.select(*exprs)


def from_stored(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Inverse of :func:`to_storable` for a known target schema."""
    exprs = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.from_json(c, f.dataType)
        else:
            c = c.cast(f.dataType)
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def _shard_glob(path: str, prefix: str, ext: str) -> list[str]:
    pattern = re.compile(re.escape(prefix) + r"_(\d+)\." + re.escape(ext) + r"$")
    found = []
    for p in glob.glob(os.path.join(local_path(path), f"{prefix}_*.{ext}")):
        m = pattern.search(os.path.basename(p))
        if m:
            found.append((int(m.group(1)), p))
    return [p for _, p in sorted(found)]


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


# ---------------------------------------------------------------- GeoPackage helpers

def gpkg_blob(wkb: bytes | None, srs_id: int) -> bytes | None:
    """GeoPackage geometry: 'GP', version 0, flags (little-endian, no envelope), SRS id, WKB."""
    if wkb is None:
        return None
    return b"GP" + bytes([0, 0x01]) + struct.pack("<i", srs_id) + bytes(wkb)


def wkb_of_gpkg(blob: bytes | None) -> bytes | None:
    """Strip the GeoPackage header, returning the WKB body."""
    if blob is None:
        return None
    blob = bytes(blob)
    if len(blob) < 8 or blob[:2] != b"GP":
        return blob
    flags = blob[3]
    envelope_bytes = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}.get((flags >> 1) & 0x07, 0)
    return blob[8 + envelope_bytes:]


def _init_gpkg(con, table: str, geom_col: str, geometry_type: str, srid: int):
    con.execute(f"PRAGMA application_id = {_GPKG_APPLICATION_ID}")
    con.execute(f"PRAGMA user_version = {_GPKG_USER_VERSION}")
    con.execute(
        "CREATE TABLE IF NOT EXISTS gpkg_spatial_ref_sys (srs_name TEXT NOT NULL, srs_id INTEGER PRIMARY KEY, "
        "organization TEXT NOT NULL, organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, "
        "description TEXT)"
    )
    # The three entries every GeoPackage must define, plus the table's SRS (WGS 84 by default).
    con.executemany(
        "INSERT OR IGNORE INTO gpkg_spatial_ref_sys VALUES (?, ?, ?, ?, ?, ?)",
        [
            ("Undefined cartesian SRS", -1, "NONE", -1, "undefined", "undefined cartesian coordinate reference system"),
            ("Undefined geographic SRS", 0, "NONE", 0, "undefined", "undefined geographic coordinate reference system"),
            ("WGS 84 geodetic", 4326, "EPSG", 4326,
             'GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],'
             'PRIMEM["Greenwich",0],UNIT["degree",0.0174532925199433]]',
             "longitude/latitude coordinates in decimal degrees on the WGS 84 spheroid"),
        ],
    )
    if srid not in (-1, 0, 4326):
        con.execute("INSERT OR IGNORE INTO gpkg_spatial_ref_sys VALUES (?, ?, 'EPSG', ?, 'undefined', NULL)",
                    (f"EPSG:{srid}", srid, srid))
    con.execute(
        "CREATE TABLE IF NOT EXISTS gpkg_contents (table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL, "
        "identifier TEXT UNIQUE, description TEXT DEFAULT '', last_change DATETIME NOT NULL DEFAULT "
        "(strftime('%Y-%m-%dT%H:%M:%fZ','now')), min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE, "
        "srs_id INTEGER)"
    )
    con.execute(
        "CREATE TABLE IF NOT EXISTS gpkg_geometry_columns (table_name TEXT NOT NULL, column_name TEXT NOT NULL, "
        "geometry_type_name TEXT NOT NULL, srs_id INTEGER NOT NULL, z TINYINT NOT NULL, m TINYINT NOT NULL, "
        "PRIMARY KEY (table_name, column_name))"
    )
    con.execute("INSERT OR REPLACE INTO gpkg_contents (table_name, data_type, identifier, srs_id) "
                "VALUES (?, 'features', ?, ?)", (table, table, srid))
    con.execute("INSERT OR REPLACE INTO gpkg_geometry_columns VALUES (?, ?, ?, ?, 0, 0)",
                (table, geom_col, geometry_type.upper(), srid))


# ---------------------------------------------------------------- writer


@dataclass
class _Staged(WriterCommitMessage):
    partition: int
    path: str
    rows: int


def _feature_key(schema: T.StructType) -> str:
    """Name of the integer key that a GeoPackage feature table must have; SQLite numbers the rows."""
    taken, name = {f.name.lower() for f in schema.fields}, "fid"
    while name in taken:
        name = "_" + name
    return name


def _create_table(con, table: str, schema: T.StructType, fid: str | None, geom_col: str | None, geometry_type: str):
    cols = []
    if fid:
        cols.append(f"{_quote(fid)} INTEGER PRIMARY KEY AUTOINCREMENT")
    for f in schema.fields:
        if f.name == fid:
            continue
        decl = geometry_type.upper() if f.name == geom_col else _DECLARED.get(type(f.dataType), "TEXT")
        if geom_col and decl == "BIGINT":
            decl = "INTEGER"  # GeoPackage has no BIGINT; its INTEGER has 64 bits
        cols.append(f"{_quote(f.name)} {decl}")
    con.execute(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({', '.join(cols)})")


class _ShardWriter(DataSourceArrowWriter):
    def __init__(self, options, schema: T.StructType, overwrite: bool):
        self.path = local_path(options["path"])
        self.table = options.get("table", "features")
        self.prefix = options.get("prefix", self.table)
        self.gpkg = options.get("format", "sqlite") == "gpkg"
        self.ext = "gpkg" if self.gpkg else "db"
        self.geom_col = options.get("geometry_column") or None
        self.geometry_type = options.get("geometry_type", "GEOMETRY")
        self.srid = int(options.get("srid", "4326"))
        self.fid = options.get("fid") or (_feature_key(schema) if self.gpkg else None)
        self.job = options.get("job") or uuid.uuid4().hex
        self.schema = schema
        self.overwrite = overwrite

    def _staging(self) -> str:
        return os.path.join(self.path, "_staging", self.job)

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        attempt = ctx.taskAttemptId() if ctx else uuid.uuid4().int % 10**9
        os.makedirs(self._staging(), exist_ok=True)
        target = os.path.join(self._staging(), f"part-{pid:05d}-{attempt}.{self.ext}")
        con = sqlite3.connect(target, isolation_level=None)
        rows = 0
        try:
            con.execute("PRAGMA journal_mode = OFF")
            con.execute("PRAGMA synchronous = OFF")
            if self.gpkg:
                _init_gpkg(con, self.table, self.geom_col or "geom", self.geometry_type, self.srid)
            _create_table(con, self.table, self.schema, self.fid, self.geom_col if self.gpkg else None,
                          self.geometry_type)
            names = [f.name for f in self.schema.fields]
            insert = (f"INSERT INTO {_quote(self.table)} ({', '.join(_quote(n) for n in names)}) "
                      f"VALUES ({', '.join('?' for _ in names)})")
            geom_i = names.index(self.geom_col) if (self.gpkg and self.geom_col in names) else None
            con.execute("BEGIN")
            for batch in iterator:
                columns = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
                if geom_i is not None:
                    columns[geom_i] = [gpkg_blob(g, self.srid) for g in columns[geom_i]]
                con.executemany(insert, zip(*columns))
                rows += batch.num_rows
            con.execute("COMMIT")
        except BaseException:
            con.close()
            if os.path.exists(target):
                os.remove(target)
            raise
        con.close()
        return _Staged(pid, target, rows)

    def _empty_shard(self, target: str):
        con = sqlite3.connect(target, isolation_level=None)
        if self.gpkg:
            _init_gpkg(con, self.table, self.geom_col or "geom", self.geometry_type, self.srid)
        _create_table(con, self.table, self.schema, self.fid, self.geom_col if self.gpkg else None,
                      self.geometry_type)
        con.commit()
        con.close()

    def commit(self, messages):
        staged = sorted((m for m in messages if m is not None), key=lambda m: m.partition)
        existing = _shard_glob(self.path, self.prefix, self.ext)
        start = 0
        if not self.overwrite and existing:
            last = os.path.basename(existing[-1])
            start = int(re.search(r"_(\d+)\.", last[len(self.prefix):]).group(1)) + 1
        written = [os.path.join(self.path, f"{self.prefix}_{start + i:03d}.{self.ext}") for i in range(len(staged))]
        for m, target in zip(staged, written):
            os.replace(m.path, target)
        if self.overwrite:
            for old in set(existing) - set(written):
                tmp = old + f".{self.job}.tmp"
                self._empty_shard(tmp)
                os.replace(tmp, old)
        self._remove_staging()

    def abort(self, messages):
        for m in messages or []:
            if m is not None and os.path.exists(m.path):
                os.remove(m.path)
        self._remove_staging()

    def _remove_staging(self):
        staging = self._staging()
        if os.path.isdir(staging):
            for name in os.listdir(staging):
                os.remove(os.path.join(staging, name))
            os.rmdir(staging)
        parent = os.path.dirname(staging)
        if os.path.isdir(parent) and not os.listdir(parent):
            os.rmdir(parent)


# ---------------------------------------------------------------- reader


class _ShardPartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class _ShardReader(DataSourceReader):
    def __init__(self, options, schema: T.StructType):
        self.path = local_path(options["path"])
        self.table = options.get("table", "features")
        self.prefix = options.get("prefix", self.table)
        self.ext = "gpkg" if options.get("format", "sqlite") == "gpkg" else "db"
        self.geom_col = options.get("geometry_column") or None
        self.schema = schema

    def partitions(self):
        return [_ShardPartition(p) for p in _shard_glob(self.path, self.prefix, self.ext)]

    def read(self, partition):
        names = [f.name for f in self.schema.fields]
        con = sqlite3.connect(f"file:{partition.path}?mode=ro", uri=True)
        try:
            cur = con.execute(f"SELECT {', '.join(_quote(n) for n in names)} FROM {_quote(self.table)}")
            geom_i = names.index(self.geom_col) if self.geom_col in names else None
            while True:
                rows = cur.fetchmany(_BATCH_ROWS)
                if not rows:
                    break
                for row in rows:
                    if geom_i is not None:
                        row = list(row)
                        row[geom_i] = wkb_of_gpkg(row[geom_i])
                    yield tuple(row)
        finally:
            con.close()


class ShardsDataSource(DataSource):
    """``featurelake_shards``: numbered SQLite (or GeoPackage) files, one per task."""

    @classmethod
    def name(cls):
        return "featurelake_shards"

    def schema(self):
        if "schema" in self.options:
            return self.options["schema"]
        return infer_shard_schema(self.options["path"], self.options.get("table", "features"),
                                  self.options.get("prefix", self.options.get("table", "features")),
                                  "gpkg" if self.options.get("format", "sqlite") == "gpkg" else "db")

    def writer(self, schema, overwrite):
        return _ShardWriter(self.options, schema, overwrite)

    def reader(self, schema):
        return _ShardReader(self.options, schema)


def infer_shard_schema(path: str, table: str, prefix: str, ext: str = "db") -> str:
    """Schema from the declared column types of the first shard (driver reads one header).

    The row key of a GeoPackage is left out, since it numbers rows within one file only.
    """
    shards = _shard_glob(path, prefix, ext)
    if not shards:
        raise FileNotFoundError(f"no {prefix}_NNN.{ext} shards under {path}")
    con = sqlite3.connect(f"file:{shards[0]}?mode=ro", uri=True)
    try:
        cols = con.execute(f"PRAGMA table_info({_quote(table)})").fetchall()
    finally:
        con.close()
    return ", ".join(f"`{c[1]}` {_SPARK_OF_DECLARED.get((c[2] or 'TEXT').upper(), 'string')}" for c in cols
                     if not (ext == "gpkg" and c[5]))


def _register(spark: SparkSession):
    spark.dataSource.register(ShardsDataSource)


def write_sqlite_shards(df: DataFrame, path: str, table: str = "features", prefix: str | None = None,
                        mode: str = "overwrite", fid: str | None = None) -> None:
    """One SQLite file per task, named ``<prefix>_NNN.db``, published on commit."""
    _register(df.sparkSession)
    out = to_storable(df)
    if fid:
        out = out.withColumn(fid, F.monotonically_increasing_id()).select(fid, *out.columns)
    os.makedirs(local_path(path), exist_ok=True)
    (out.write.format("featurelake_shards").mode(mode).option("path", path).option("table", table)
     .option("prefix", prefix or table).option("fid", fid or "").save())


def read_sqlite_shards(spark: SparkSession, path: str, table: str = "features", prefix: str | None = None,
                       schema: T.StructType | None = None) -> DataFrame:
    """All shards of a prefix as one table; ``schema`` restores nested and time types."""
    _register(spark)
    reader = (spark.read.format("featurelake_shards").option("path", path).option("table", table)
              .option("prefix", prefix or table))
    if schema is not None:
        reader = reader.schema(stored_schema(schema))
    df = reader.load()
    return from_stored(df, schema) if schema is not None else df


def write_gpkg_shards(df: DataFrame, path: str, table: str = "features", geometry_column: str = "geometry",
                      geometry_type: str = "GEOMETRY", srid: int = 4326, prefix: str | None = None,
                      mode: str = "overwrite") -> None:
    """One GeoPackage file per task with filled metadata tables, published on commit."""
    _register(df.sparkSession)
    out = to_storable(df)
    os.makedirs(local_path(path), exist_ok=True)
    (out.write.format("featurelake_shards").mode(mode).option("path", path).option("table", table)
     .option("prefix", prefix or table).option("format", "gpkg").option("geometry_column", geometry_column)
     .option("geometry_type", geometry_type).option("srid", str(srid)).save())


def read_gpkg_shards(spark: SparkSession, path: str, table: str = "features", geometry_column: str = "geometry",
                     prefix: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """All GeoPackage shards of a prefix as one table with WKB geometry."""
    _register(spark)
    reader = (spark.read.format("featurelake_shards").option("path", path).option("table", table)
              .option("prefix", prefix or table).option("format", "gpkg")
              .option("geometry_column", geometry_column))
    if schema is not None:
        reader = reader.schema(stored_schema(schema))
    df = reader.load()
    return from_stored(df, schema) if schema is not None else df


def gpkg_metadata(path: str, prefix: str) -> list[dict]:
    """Metadata rows of every GeoPackage shard (for audits and tests)."""
    out = []
    for p in _shard_glob(path, prefix, "gpkg"):
        con = sqlite3.connect(f"file:{p}?mode=ro", uri=True)
        try:
            out.append({
                "file": p,
                "application_id": con.execute("PRAGMA application_id").fetchone()[0],
                "contents": con.execute("SELECT table_name, data_type, srs_id FROM gpkg_contents").fetchall(),
                "geometry_columns": con.execute("SELECT * FROM gpkg_geometry_columns").fetchall(),
                "srs": [r[0] for r in con.execute("SELECT srs_id FROM gpkg_spatial_ref_sys").fetchall()],
            })
        finally:
            con.close()
    return out


__all__ = ["ShardsDataSource", "write_sqlite_shards", "read_sqlite_shards", "write_gpkg_shards",
           "read_gpkg_shards", "gpkg_metadata", "gpkg_blob", "wkb_of_gpkg"]
