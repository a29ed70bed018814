"""Replay stored rows through a streaming job to test it before using a live source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_micros

from eventlake.sources import files
from eventlake.sources.scratch import create_scratch_folder
from eventlake.sources.writing import writer_of
from eventlake.streaming.job import StreamJob

REPLAY_BATCHES = 3


def replay(
    job: StreamJob, df: DataFrame, timestamp_col: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Feed ``df`` to a new job in batches ordered by ``timestamp_col`` and return its result.

    Rows are split at timestamp quantiles and written once, without a shuffle. The batches are then
    added to the source one at a time, and the job is stopped and resumed between them.
    """
    spark = df.sparkSession
    micros = unix_micros(timestamp_col)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(micros.alias("micros")).approxQuantile(
        "micros", probabilities, 0.01
    )
    batch_index = sum(
        ((micros > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    batched = df.select(*job.columns, batch_index.alias("part"))

    with create_scratch_folder(spark, "replay") as scratch:
        staging_dir = f"{scratch.path}/waiting"
        source_prefix = f"{scratch.path}/arrived"
        with writer_of(batched) as writer:
            writer.partitionBy("part").parquet(staging_dir)
        reader = spark.readStream.schema(batched.drop("part").schema)
        source = reader.parquet(f"{files.literal(source_prefix)}-*")
        for index in sorted(
            files.list_children(spark, staging_dir, "part=").values(), key=int
        ):
            scratch.rename(f"{staging_dir}/part={index}", f"{source_prefix}-{index}")
            job.drain(source)
    return job.read()
