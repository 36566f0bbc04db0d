"""Ids that tell rows apart also where a table's doc_id is null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

ROW_ID = "__row_id"


def with_row_ids(docs: DataFrame, nulls_first: bool) -> DataFrame:
    """``docs`` with a column ``ROW_ID``, different in every row and in the order of doc_id.

    It is doc_id itself where that will do; only otherwise are the rows sorted and written anew.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(ROW_ID, F.col("doc_id"))
    by_id = F.asc_nulls_first("doc_id") if nulls_first else F.asc_nulls_last("doc_id")
    # The second key spreads rows of one doc_id over several tasks.
    ordered = docs.orderBy(by_id, F.monotonically_increasing_id())
    return materialize(ordered.withColumn(ROW_ID, F.monotonically_increasing_id()))
