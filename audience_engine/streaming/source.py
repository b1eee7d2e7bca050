"""The ad log as a stream of delivered Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.sources.tables import ADLOG_SCHEMA, check_files

FILE_COLUMN = "_source_file"


def log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the files delivered to ``source_dir`` in arrival order, a few per micro-batch.

    The declared schema is applied on read; each row keeps the name of its
    file so every micro-batch can be checked against what was really written.
    """
    return (spark.readStream.schema(ADLOG_SCHEMA)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .parquet(source_dir)
                 .withColumn(FILE_COLUMN, F.input_file_name()))


def check_batch_files(batch: DataFrame) -> DataFrame:
    """Fail the micro-batch before it writes anything if any file lacks or retypes a column.

    The stream stops on the error and restarts from the same batch once the
    files are fixed.
    """
    files = [r[0] for r in batch.select(FILE_COLUMN).distinct().collect()]
    check_files(batch.sparkSession, files, ADLOG_SCHEMA)
    return batch.drop(FILE_COLUMN)
