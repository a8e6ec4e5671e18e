"""A stored table that is derived from rows arriving in loads.

Two folders lie side by side: all rows received, each once, and the table made
of them.  Both are divided by the same column, and a row of the table depends only
on received rows of its own part.  A load adds the rows that are new and makes
the touched parts anew; the other parts stay as they are.

The order of these steps makes a load safe to repeat: one that was interrupted
leaves rows received but parts not yet remade, and the next run of the same
load remakes them.  Loads of one table must follow each other, not overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RefreshedTable:
    """The table at ``folder``, made by ``derive`` from received rows.

    ``keys`` tell which rows are the same (nulls equal each other); ``part`` is
    the dividing column, which ``derive`` must keep and which has a bounded
    number of values, such as months or hash buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], part: str, derive: Callable[[DataFrame], DataFrame]):
        self.spark, self.keys, self.part, self.derive = spark, list(keys), part, derive
        self.received_folder, self.result_folder = f"{folder}/received", f"{folder}/result"
        self._empty: DataFrame | None = None

    def _stored(self, folder: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(folder)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def load(self, rows: DataFrame) -> list:
        """Take in rows and refresh the parts that they touch, which are returned."""
        self._empty = self.derive(rows.limit(0))
        touched = [r[0] for r in rows.select(self.part).distinct().collect()]  # one row for each part
        if not touched:
            return []
        inside = F.col(self.part).isin([p for p in touched if p is not None])
        if None in touched:
            inside = F.coalesce(inside, F.lit(False)) | F.col(self.part).isNull()
        once = rows.dropDuplicates(self.keys)
        stored = self._stored(self.received_folder)
        if stored is not None:
            known = stored.where(inside).select(self.part, *self.keys).alias("known")
            same = [F.col(f"new.{k}").eqNullSafe(F.col(f"known.{k}")) for k in dict.fromkeys([self.part, *self.keys])]
            once = once.alias("new").join(known, same, "left_anti")
        once.hint("rebalance", self.part).write.mode("append").partitionBy(self.part).parquet(self.received_folder)
        received = self.spark.read.schema(rows.schema).parquet(self.received_folder).where(inside)
        made = self.derive(received).hint("rebalance", self.part)
        made.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.part).parquet(self.result_folder)
        return touched

    def result(self) -> DataFrame:
        """The table as stored, without rows if the loads had none."""
        found = self._stored(self.result_folder)
        found = self._empty if found is None else found
        if found is None:
            raise ValueError(f"nothing has been loaded into {self.result_folder}")
        return found
