"""Bounded samples of labelled rows to train small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, id_col: str, label_col: str, most: int) -> DataFrame:
    """At most ``most`` rows of every label, picked by a hash of their id; reruns pick the same.

    Labels are counted first, so a thin hash range of a large label is ranked, never all of it.
    Rows without a label are left out.
    """
    labelled = rows.where(F.col(label_col).isNotNull())
    counts = labelled.groupBy(label_col).count().collect()  # one row per label
    if not counts:
        return labelled
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(0.0)
    for label, count in counts:
        share = F.when(F.col(label_col) == label, F.lit(min(1.0, 2 * most / count + 20 / count))).otherwise(share)
    order = Window.partitionBy(label_col).orderBy(F.xxhash64(F.col(id_col), F.lit("sample")), id_col)
    return labelled.where(place < share).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")
