"""SparkSession configuration. Jobs take a session from the caller, who can build one here."""

import os
from collections.abc import Mapping
from pathlib import Path

import pyspark
from pyspark import SparkConf
from pyspark.sql import SparkSession

from pitledger.errors import PitledgerError

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Splitting skewed join partitions pays off even when it adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Nearly all trips are distinct, so the small first-level aggregate hash map would rarely hit.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Snapshots written by pandas have nanosecond timestamps. Spark can only read these as
    # longs, which the cleaning step then converts.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Rows are several times larger in memory than on disk, so this keeps a task at a few hundred MB.
INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024

# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
MAX_SHUFFLE_PARTITIONS = 200_000

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def s3a_connector() -> str:
    """Return the Maven coordinates of the S3A connector for the installed Hadoop version."""
    spark_home = Path(os.environ.get("SPARK_HOME") or pyspark.__path__[0])
    for jar in spark_home.glob("jars/hadoop-client-api-*.jar"):
        return f"org.apache.hadoop:hadoop-aws:{jar.stem.removeprefix('hadoop-client-api-')}"
    raise PitledgerError(
        f"{spark_home} holds no Hadoop client: name the connector to use"
    )


def object_store_settings(
    endpoint: str | None = None,
    bucket: str | None = None,
    credentials: tuple[str, str] | None = None,
    connector: str | None = None,
) -> dict[str, str]:
    """Return the settings a new session needs to access ``s3a://`` paths.

    ``endpoint`` points to a self-hosted, S3-compatible store, and ``credentials`` is its
    (access key, secret key) pair. Both apply to ``bucket``, or to all buckets if it is omitted.
    Without credentials, the connector uses its provider chain, e.g. ``AWS_ACCESS_KEY_ID``.
    ``connector`` is either Maven coordinates, as returned by :func:`s3a_connector`, or a
    comma-separated list of jars. Omit it if the cluster already has the connector.
    """
    prefix = f"spark.hadoop.fs.s3a.bucket.{bucket}" if bucket else "spark.hadoop.fs.s3a"
    s3a_options = dict(zip(("access.key", "secret.key"), credentials or ()))
    if endpoint:
        s3a_options |= {"endpoint": endpoint, "path.style.access": "true"}
        s3a_options["connection.ssl.enabled"] = str(
            not endpoint.startswith("http://")
        ).lower()
    settings = {f"{prefix}.{name}": value for name, value in s3a_options.items()}
    if connector:
        settings[
            "spark.jars" if connector.endswith(".jar") else "spark.jars.packages"
        ] = connector
    return settings


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`SETTINGS`, overridden by ``settings``.

    Any other configuration comes from spark-submit.
    """
    conf = SparkConf().setAll(list({**SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size; AQE coalesces small partitions.

    Does nothing if the session already has enough partitions or sets an explicit initial count.
    """
    target_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        target_partitions > default_partitions
        and spark.conf.get(_INITIAL_PARTITIONS, None) is None
    ):
        spark.conf.set(_INITIAL_PARTITIONS, target_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(_INITIAL_PARTITIONS, default_partitions))
