"""Write a stream to a warehouse with exactly one load per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.frames import repartition_small_scan
from tallystar.questionnaire import VERSION_ORDER
from tallystar.runtime import cap_tasks_to_cores, tuned
from tallystar.sources.files import Folder, scratch_folder
from tallystar.sources.landing import read_inbox_stream
from tallystar.sources.warehouse import LoadTransaction, Warehouse

REPLAY_RUNS = 3

# Use RocksDB to keep state on disk instead of the heap, and checkpoint only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_checkpoint_location(warehouse: Warehouse, job_name: str) -> str:
    """Return a job's checkpoint path, kept inside the warehouse so the checkpoint and data cannot be mismatched."""
    return f"{warehouse.root}/_progress/{job_name}"


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[LoadTransaction, DataFrame], None],
) -> None:
    """Pass each available micro-batch to ``write_batch`` and commit its load, then stop.

    Writes are idempotent: loads are named by batch ID, so a batch that Spark replays after a failure is not written twice.
    """
    spark = stream.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = f"{job_name}-{batch_id}"
        if warehouse.has_load(load_name):
            # An already committed batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.load(load_name) as load:
            write_batch(load, batch_df)

    with tuned(
        spark,
        _STATE_SETTINGS | cap_tasks_to_cores(spark, "spark.sql.shuffle.partitions"),
    ):
        query = (
            stream.writeStream.foreachBatch(commit_batch)
            .outputMode("update")
            .option("checkpointLocation", get_checkpoint_location(warehouse, job_name))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Deduplicate on ``key_columns``, emitting each key only in the first micro-batch that contains it.

    The default key identifies a delivered line. ``dropDuplicates`` would shuffle all duplicates of a key to one task,
    whereas an aggregation combines them before the shuffle. A key is new if its min and max batch timestamps match.
    """
    agg_exprs = (
        F.min(column).alias(column)
        for column in stream.columns
        if column not in key_columns
    )
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*key_columns)
        .agg(*agg_exprs, F.expr("min(_batch) = max(_batch) AS _new"))
        .filter("_new")
        .drop("_new")
    )


def replay(
    responses_df: DataFrame,
    run_job: Callable[[DataFrame], None],
    num_runs: int = REPLAY_RUNS,
) -> None:
    """Backfill a streaming job from stored responses, landing one partition at a time and running the job after each.

    Rows are hash-partitioned regardless of delivery order, and each run resumes from the previous run's checkpoint.
    """
    spark = responses_df.sparkSession
    partitioned_df = repartition_small_scan(responses_df).withColumn(
        "instalment", F.pmod(F.xxhash64(*VERSION_ORDER), F.lit(num_runs))
    )
    with scratch_folder(spark, "replay") as root:
        with tuned(spark):
            partitioned_df.write.parquet(f"{root}/waiting", partitionBy="instalment")
        folder = Folder(spark, root)
        folder.make("inbox")
        stream = read_inbox_stream(spark, f"{root}/inbox", responses_df.schema)
        for partition_dir in folder.names("waiting/instalment=*"):
            folder.move(f"waiting/{partition_dir}", f"inbox/{partition_dir}")
            run_job(stream)
