"""Message streams with the record schema of the message log.

In production the records come from Kafka (``kafka_stream``); the same
columns can also land as Parquet files in a folder (``folder_stream``),
which is how this library is exercised without a broker.  Both return
``topic, kafka_partition, kafka_offset, kafka_ts, key, value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.sources.records import RECORDS
from logsieve.sources.tables import table_path

RECORD_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, "
                 "kafka_ts timestamp, key binary, value binary")
#: Input of one micro-batch, in bytes.
BATCH_BYTES = 100 << 30


def folder_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: int | None = BATCH_BYTES) -> DataFrame:
    """Parquet record files of ``folder`` as a stream, oldest files first.

    A micro-batch ends after ``max_files_per_trigger`` files if given, else
    after about ``max_bytes_per_trigger``, also when a backlog is drained.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def _is_directory(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    except Exception:  # no JVM on the client (Spark Connect): tables are folders
        return True
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The message-log table of ``tables_dir`` read as a stream.

    The table is a folder of Parquet files (as Spark writes tables) or a
    single Parquet file; a file source needs a folder, so a single file is
    read through its parent folder with a name filter.
    """
    path = table_path(tables_dir, RECORDS)
    if _is_directory(spark, path):
        return folder_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return folder_stream(spark, tables_dir, file_glob=f"{RECORDS}.parquet",
                         max_files_per_trigger=max_files_per_trigger)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 **options: str) -> DataFrame:
    """Subscribe to one Kafka topic (needs the spark-sql-kafka package)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka_columns(reader.load())


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the message-log record columns."""
    return df.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
        F.col("key"), F.col("value"))
