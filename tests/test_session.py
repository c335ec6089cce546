import pytest

from pitledger.session import (
    MAX_SHUFFLE_PARTITIONS,
    object_store_settings,
    s3a_connector,
    configure_shuffle_partitions,
)

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TERABYTE = 2**40


@pytest.mark.parametrize(
    ("input_bytes", "expected"),
    [
        (10_000, None),
        (TERABYTE, "16384"),
        (100 * TERABYTE, str(MAX_SHUFFLE_PARTITIONS)),
    ],
)
def test_shuffle_partitions_scale_with_input_size(spark, input_bytes, expected):
    session = spark.newSession()
    configure_shuffle_partitions(session, input_bytes)
    assert session.conf.get(INITIAL_PARTITIONS_KEY, None) == expected


def test_explicit_partition_count_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(INITIAL_PARTITIONS_KEY, 500)
    configure_shuffle_partitions(session, TERABYTE)
    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "500"


def test_self_hosted_object_store_uses_per_bucket_settings():
    # The endpoint and credentials are dummy values.
    settings = object_store_settings(
        "http://store.example:9000", "mine", ("id", "secret"), "a.jar"
    )
    assert settings == {
        "spark.hadoop.fs.s3a.bucket.mine.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.bucket.mine.path.style.access": "true",
        "spark.hadoop.fs.s3a.bucket.mine.connection.ssl.enabled": "false",
        "spark.hadoop.fs.s3a.bucket.mine.access.key": "id",
        "spark.hadoop.fs.s3a.bucket.mine.secret.key": "secret",
        "spark.jars": "a.jar",
    }
    assert object_store_settings() == {}


def test_s3a_connector_matches_spark_hadoop_version(spark):
    version = spark._jvm.org.apache.hadoop.util.VersionInfo.getVersion()
    assert object_store_settings(connector=s3a_connector()) == {
        "spark.jars.packages": f"org.apache.hadoop:hadoop-aws:{version}"
    }
