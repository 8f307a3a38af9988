"""Rows picked or dropped by a list of ids, without a shuffle of the texts that the list leaves alone.

The ids' hashes mark a bitmap of fixed size that every task gets. Rows whose bit is not set cannot be
listed and stay where they are; only the others go into a join with the list. A longer list fills
the bitmap and sends more rows through the join, but never changes a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25  # a bitmap of 4 MiB


def split_by_ids(docs: DataFrame, doc_id: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may be in ``ids`` (one column, read once) and rows that are not, null ids in either."""
    place = lambda c: F.xxhash64(c.cast(docs.schema[doc_id].dataType)).bitwiseAND((1 << BITS) - 1)
    at = place(ids[ids.columns[0]])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))
    marked = ids.select(F.shiftright(at, 6).alias("word"), bit.alias("bit"))
    words = marked.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    row = pa.table({"_bitmap": pa.ListArray.from_arrays(pa.array([0, len(bitmap)], pa.int32()), pa.array(bitmap))})
    row = F.broadcast(docs.sparkSession.createDataFrame(row))  # one row of fixed size
    own = place(docs[doc_id])
    is_set = F.getbit(F.get(row["_bitmap"], F.shiftright(own, 6).cast("int")), own.bitwiseAND(63).cast("int")) == 1
    return docs.join(row, is_set, "left_semi"), docs.join(row, is_set, "left_anti")


def without_ids(docs: DataFrame, doc_id: str, ids: DataFrame) -> DataFrame:
    """The rows whose id is not in ``ids`` (one column, a written table). Rows with a null id stay."""
    listed, free = split_by_ids(docs, doc_id, ids)
    dropped = ids.select(F.col(ids.columns[0]).alias("_dropped"))
    return free.unionByName(listed.join(dropped, listed[doc_id] == dropped["_dropped"], "left_anti"))
