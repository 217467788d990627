"""Tables that streaming batches add to, each batch exactly once.

Every attempt at a batch writes a folder of its own and then adds a small commit record that
names it. Readers follow the records, one folder per batch id, so a replayed batch never doubles
a row, and nothing that a reader may be using is ever deleted or replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A table is written whole once in so many batches, and by new or changed rows in between, so
# that readers never open more folders than this.
WHOLE_EVERY = 20
COMMIT = "batch_id long, folder string, whole boolean"


class BatchTable:
    """With keys, the newest row of each key (nulls are equal); without, all rows of all batches."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str] = ()):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, list(keys)

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT).json(f"{self.root}/commits")
        except AnalysisException as error:
            # No batch has been committed yet; any other fault is the caller's to see.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT)

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [name for name in self.schema.fieldNames() if name not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct("_batch", *values), "_batch").alias("_row"))
        return newest.select(*self.keys, "_row._batch", *[f"_row.{name}" for name in values])

    def _rows(self, commits: DataFrame) -> DataFrame:
        """The table's rows with _batch, the batch that wrote them."""
        stored = T.StructType([*self.schema.fields, T.StructField("_batch", T.LongType())])
        start = commits.where("whole").agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
        # One short record per batch since the table was last written whole.
        folders = commits.where(F.col("batch_id") >= start).groupBy("batch_id").agg(F.max("folder").alias("folder")).collect()
        if not folders:
            return self.spark.createDataFrame([], stored)
        rows = self.spark.read.schema(stored).parquet(*[f"{self.root}/{row['folder']}" for row in folders])
        return self._newest(rows) if self.keys else rows

    def before(self, batch_id: int) -> DataFrame:
        """The table as of the end of the batch before batch_id."""
        return self._rows(self._commits().where(F.col("batch_id") < batch_id)).drop("_batch")

    def latest(self) -> DataFrame:
        """The table as of the last committed batch; empty if there is none."""
        return self._rows(self._commits()).drop("_batch")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Commit a batch: new rows, or with keys the rows of new and changed keys."""
        rows = rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("_batch"))
        whole = batch_id > 0 and batch_id % WHOLE_EVERY == 0
        if whole:
            rows = self._rows(self._commits().where(F.col("batch_id") < batch_id)).unionByName(rows)
            rows = self._newest(rows) if self.keys else rows
        folder = f"batches/{batch_id}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/{folder}")
        self.spark.createDataFrame([(batch_id, folder, whole)], COMMIT).coalesce(1).write.mode("append").json(f"{self.root}/commits")
