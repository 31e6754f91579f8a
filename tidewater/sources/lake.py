"""Lake tables: Parquet folders on a file system or an S3-compatible object store.

Object-store access is configuration, not code: ``ObjectStore`` turns an
endpoint, a key pair, path-style addressing and TLS into ``fs.s3a.*`` options,
which Spark passes to the Hadoop file system of that one read or write.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ObjectStore:
    """Settings of an S3-compatible object store (for example a local MinIO)."""

    endpoint: str
    access_key: str
    secret_key: str
    path_style: bool = True
    tls: bool = False

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = "tidewater.store.") -> "ObjectStore | None":
        """Settings from the session (``tidewater.store.endpoint``, ``.access_key``, ``.secret_key``,
        ``.path_style``, ``.tls``); None when no endpoint is configured."""
        endpoint = spark.conf.get(f"{prefix}endpoint", None)
        if not endpoint:
            return None
        return cls(endpoint=endpoint,
                   access_key=spark.conf.get(f"{prefix}access_key", ""),
                   secret_key=spark.conf.get(f"{prefix}secret_key", ""),
                   path_style=spark.conf.get(f"{prefix}path_style", "true").lower() == "true",
                   tls=spark.conf.get(f"{prefix}tls", "false").lower() == "true")

    def options(self) -> dict[str, str]:
        """Hadoop S3A options for a ``DataFrameReader``/``DataFrameWriter``."""
        endpoint = self.endpoint
        for scheme in ("http://", "https://"):
            if endpoint.startswith(scheme):
                endpoint = endpoint[len(scheme):]
        return {
            "fs.s3a.endpoint": endpoint,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.path.style.access": str(self.path_style).lower(),
            "fs.s3a.connection.ssl.enabled": str(self.tls).lower(),
        }

    def connect(self, spark: SparkSession, location: str) -> None:
        """Use these settings for the bucket of ``location`` in everything the session does.

        Tables read by catalog name, the quote history and streams take no options of
        their own.  Other buckets keep their settings, so two stores can be used at once.
        """
        address = urlsplit(location)
        if address.scheme == "s3a":
            for name, value in self.options().items():
                spark.conf.set(name.replace("fs.s3a.", f"fs.s3a.bucket.{address.netloc}."), value)


def _file_system(spark: SparkSession, location: str, store: ObjectStore | None):
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    for name, value in (store.options() if store else {}).items():
        conf.set(name, value)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(conf), path


def exists(spark: SparkSession, location: str, store: ObjectStore | None = None) -> bool:
    """Whether there is a file or folder at ``location``."""
    files, path = _file_system(spark, location, store)
    return files.exists(path)


def matching_paths(spark: SparkSession, pattern: str, store: ObjectStore | None = None) -> list[str]:
    """Files and folders whose path matches ``pattern``, in which ``*`` stands for any part of a name."""
    files, path = _file_system(spark, pattern, store)
    return [found.getPath().toString() for found in files.globStatus(path) or []]


def read_table(spark: SparkSession, location: str, store: ObjectStore | None = None) -> DataFrame:
    """Read a lake table (a Parquet file or folder); timestamps keep their stored wall-clock values."""
    reader = spark.read
    if store is not None:
        reader = reader.options(**store.options())
    return reader.parquet(location)


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table ``<source_dir>/<name>.parquet``."""
    return read_table(spark, f"{source_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, location: str, store: ObjectStore | None = None,
                partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Snappy Parquet at ``location``, replacing what the last run left there.

    The replace is the Spark commit protocol's: new files are committed at job
    end, so a failed write raises and the caller's later stages do not run.
    """
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if store is not None:
        writer = writer.options(**store.options())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return location
