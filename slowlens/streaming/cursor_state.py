"""The cursor rule over streams of landing snapshots.

Each micro-batch applies the batch cursor rule to the polls that landed since
the last one, starting from the cursors saved with it. Polls are taken in
landing order; one whose number is not above those taken before it came late
and adds nothing. No shard's rows ever meet in one function call.

A micro-batch writes its entries, counter resets and the cursors of every
shard to one new folder, which gets its final name when it is complete. A
batch that Spark repeats after a failure finds that folder and does nothing,
or starts afresh; what a failed attempt left is in ``_staged`` and is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slowlens.operators import cursor_rule as CR
from slowlens.schemas import CURSOR, ENTRY_COLUMNS, SNAPSHOT
from slowlens.session import cut_lineage, path_exists, publish

ENTRY_SCHEMA = T.StructType([SNAPSHOT[c] for c in ENTRY_COLUMNS])


def polls_in_landing_order(snapshots: DataFrame) -> DataFrame:
    """The non-empty polls that did not come late, with their highest and lowest id."""
    ok = snapshots.where("error IS NULL AND id IS NOT NULL")
    return in_landing_order(ok.groupBy(*CR.POLL).agg(
        F.max("id").alias("max_id"), F.min("id").alias("min_id"), F.min("landed_at").alias("_landed")))


def in_landing_order(polls: DataFrame) -> DataFrame:
    """Of polls with the time they ``_landed``, those whose number is above all that landed before.

    The highest poll number so far is found within each hour of landing, and
    then carried over the hours, so a long backlog of one shard is split.
    """
    polls = polls.withColumn("_hour", F.date_trunc("hour", "_landed"))
    hours = polls.groupBy(*CR.SHARD, "_hour").agg(F.max("poll_seq").alias("_highest"))
    earlier = Window.partitionBy(*CR.SHARD).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*CR.SHARD, "_hour", F.max("_highest").over(earlier).alias("_carried"))
    before = Window.partitionBy(*CR.SHARD, "_hour").orderBy("_landed", "poll_seq").rowsBetween(Window.unboundedPreceding, -1)
    polls = polls.withColumn("_before", F.max("poll_seq").over(before)).join(hours, [*CR.SHARD, "_hour"])
    taken = F.col("poll_seq") > F.coalesce(F.greatest("_before", "_carried"), F.lit(-1))
    return polls.where(taken).drop("_landed", "_hour", "_before", "_carried")


def batch_folder(out_path: str, batch_id: int) -> str:
    return f"{out_path.rstrip('/')}/batch={batch_id:09d}"


@contextmanager
def published(spark: SparkSession, out_path: str, target: str) -> Iterator[str]:
    """A new folder that gets its final name when the block has written everything to it."""
    staged = f"{out_path.rstrip('/')}/_staged/{uuid.uuid4().hex}"
    yield staged
    publish(spark, staged, target)


def cursor_step(out_path: str, write: Callable[[DataFrame, DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that advances the cursors saved under ``out_path``.

    ``write`` gets the landed rows, their annotated polls and the folder to write to.
    """

    def step(snapshots: DataFrame, batch_id: int) -> None:
        spark, target = snapshots.sparkSession, batch_folder(out_path, batch_id)
        if path_exists(spark, target):
            return
        saved = spark.read.schema(CURSOR).parquet(f"{batch_folder(out_path, batch_id - 1)}/cursors") if batch_id else None
        polls = cut_lineage(CR.with_previous_poll(polls_in_landing_order(snapshots), saved), "polls")
        with published(spark, out_path, target) as staged:
            write(snapshots, polls, staged)
            CR.cursors_of_polls(polls, saved).coalesce(1).write.parquet(f"{staged}/cursors")

    return step


def new_entries_of_batch(snapshots: DataFrame, polls: DataFrame) -> DataFrame:
    return CR.entries_of_polls(snapshots, polls, only_new=True).select(*ENTRY_COLUMNS)


def read_batches(spark: SparkSession, out_path: str, kind: str, schema: T.StructType) -> DataFrame:
    """What all completed micro-batches wrote of one kind (``entries`` or ``resets``)."""
    if not path_exists(spark, batch_folder(out_path, 0)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_path.rstrip('/')}/batch=*/{kind}")
