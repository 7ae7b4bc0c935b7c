"""featurelake: Spark jobs for large geospatial feature tables.

The package reads map-data releases stored as Parquet (addresses, places, road
segments and connectors, buildings, admin boundaries), flattens their nested
columns into analysis-ready tables, audits and profiles them, filters them by
attribute or by a longitude/latitude window, and writes restartable exports to
Parquet, CSV and sharded SQLite or GeoPackage files.

Every operator is a plain function from DataFrame to DataFrame (usable with
``df.transform``) or a job taking ``(spark, root)`` where ``root`` is a folder
holding the feature tables as ``<name>.parquet``.
"""

from featurelake.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
