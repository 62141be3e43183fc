"""Object-store access for dumps and tables.

Paths are Hadoop URIs (s3a://, gs://, abfs://, hdfs://, file://); readers
and writers take them as they are. The S3A connector's connection timeout
and pool size are set on the session's Hadoop configuration, and other
per-job options can be passed to the readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Connection settings of the S3A connector used for large dump reads.
S3A_TIMEOUT_MS = 500000
S3A_MAX_CONNECTIONS = 100

# Session settings under which S3A output appears in place when a job commits, without a rename, which
# would copy it. They must be set before the session starts and need Spark's hadoop-cloud module.
S3A_COMMIT = {
    "spark.sql.sources.commitProtocolClass": "org.apache.spark.internal.io.cloud.PathOutputCommitProtocol",
    "spark.sql.parquet.output.committer.class": "org.apache.spark.internal.io.cloud.BindingParquetOutputCommitter",
    "spark.hadoop.fs.s3a.committer.name": "magic",
}


def configure_object_store(spark: SparkSession, timeout_ms: int | None = S3A_TIMEOUT_MS,
                           max_connections: int | None = S3A_MAX_CONNECTIONS) -> dict[str, str]:
    """Set the S3A connection timeout and pool size; returns the settings applied."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    applied = {}
    if timeout_ms is not None:
        applied["fs.s3a.connection.timeout"] = str(int(timeout_ms))
    if max_connections is not None:
        applied["fs.s3a.connection.maximum"] = str(int(max_connections))
    for k, v in applied.items():
        conf.set(k, v)
    return applied


def storage_options(timeout_ms: int = S3A_TIMEOUT_MS, max_connections: int = S3A_MAX_CONNECTIONS) -> dict[str, str]:
    """The same settings as reader/writer options (Hadoop options prefixed per job)."""
    return {
        "fs.s3a.connection.timeout": str(int(timeout_ms)),
        "fs.s3a.connection.maximum": str(int(max_connections)),
    }


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; errors of the storage are raised."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
