"""Message topics.

A :class:`Topic` is read and written with Kafka's record layout
(``key, value, topic, partition, offset, timestamp, timestampType``).  With
``bootstrap_servers`` set it uses Spark's Kafka source and sink.  Without it,
the topic is a folder of Parquet segments in that same layout: publishing
appends a segment, batch reads take every segment present, and streaming
reads pick up new segments in order, with the file source's checkpointed
log standing in for committed offsets.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Kafka's record layout, as Spark's Kafka source returns it.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)


def kafka_options(
    bootstrap_servers: str,
    security_protocol: str | None = None,
    sasl_mechanism: str | None = None,
    username: str | None = None,
    password: str | None = None,
) -> dict[str, str]:
    """Client options for a Kafka cluster, with SASL/PLAIN login when credentials are given."""
    options = {"kafka.bootstrap.servers": bootstrap_servers}
    if security_protocol:
        options["kafka.security.protocol"] = security_protocol
    if sasl_mechanism:
        options["kafka.sasl.mechanism"] = sasl_mechanism
    if username is not None:
        escaped_user = username.replace('"', '\\"')
        escaped_password = (password or "").replace('"', '\\"')
        options["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{escaped_user}" password="{escaped_password}";'
        )
    return options


@dataclass(frozen=True)
class Topic:
    """A topic on a Kafka cluster or in a folder of Parquet segments."""

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None
    client_options: Mapping[str, str] = field(default_factory=dict)
    segment_glob: str | None = None
    partitions: int = 1
    min_read_partitions: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def _kafka(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.bootstrap_servers}
        options.update(self.client_options)
        if self.min_read_partitions:
            # Split large topic partitions over more Spark tasks than the topic has partitions.
            options["minPartitions"] = str(self.min_read_partitions)
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        """Every message present now, from the earliest offset."""
        if self.is_kafka:
            return (
                spark.read.format("kafka")
                .options(**self._kafka())
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load()
            )
        reader = spark.read.schema(RECORD_SCHEMA)
        if self.segment_glob:
            reader = reader.option("pathGlobFilter", self.segment_glob)
        return reader.parquet(self.path)

    def read_stream(
        self,
        spark: SparkSession,
        max_segments_per_trigger: int | None = None,
        max_offsets_per_trigger: int | None = None,
    ) -> DataFrame:
        """The topic as a stream from the earliest offset."""
        if self.is_kafka:
            reader = (
                spark.readStream.format("kafka")
                .options(**self._kafka())
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
            )
            if max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
            return reader.load()
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if self.segment_glob:
            reader = reader.option("pathGlobFilter", self.segment_glob)
        if max_segments_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_segments_per_trigger))
        return reader.parquet(self.path)

    def publish(self, values: DataFrame) -> None:
        """Append one keyless message per row of a DataFrame with a ``value`` column.

        For a segment folder, offsets continue after the largest one present;
        they are unique and increase in write order, though not consecutive.
        The end offset of every append is recorded in a small ``_offsets``
        log inside the folder (readers skip ``_`` paths), so the next append
        finds it without scanning the messages.
        """
        if self.is_kafka:
            (
                values.select(F.col("value").cast("string").alias("value"))
                .write.format("kafka")
                .options(**self._kafka())
                .option("topic", self.name)
                .save()
            )
            return
        spark = values.sparkSession
        base = self._next_offset(spark)
        record = values.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(self.name).alias("topic"),
            F.pmod(F.spark_partition_id(), F.lit(self.partitions)).cast("int").alias("partition"),
            (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        observation = Observation(f"publish_{self.name}")
        record = record.observe(observation, F.max("offset").alias("last"), F.count(F.lit(1)).alias("rows"))
        record.write.mode("append").parquet(self.path)
        ends = observation.get
        if ends.get("rows"):
            spark.createDataFrame([(base, int(ends["last"]))], "first long, last long").write.mode(
                "append"
            ).parquet(self._offset_log)

    @property
    def _offset_log(self) -> str:
        return f"{self.path.rstrip('/')}/_offsets"

    def _next_offset(self, spark: SparkSession) -> int:
        if path_exists(spark, self._offset_log):
            last = spark.read.parquet(self._offset_log).agg(F.max("last")).first()[0]
        elif path_exists(spark, self.path):
            last = self.read(spark).agg(F.max("offset")).first()[0]
        else:
            last = None
        return 0 if last is None else int(last) + 1


def segments_of(spark: SparkSession, table_path: str) -> tuple[str, str | None]:
    """The folder and file-name filter through which a stream can read a Parquet table.

    Streaming sources need a folder, so a single file is read through its
    parent folder with its name as the filter.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return table_path, None
    return str(hadoop_path.getParent().toString()), hadoop_path.getName()


def topic_over_table(spark: SparkSession, name: str, table_path: str) -> Topic:
    """A topic over a record table stored as a Parquet folder or as one Parquet file."""
    folder, name_filter = segments_of(spark, table_path)
    return Topic(name, path=folder, segment_glob=name_filter)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern; none if its folder doesn't exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(found.getPath().toString()) for found in fs.globStatus(hadoop_path) or []]


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote (used to expire old table versions)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
