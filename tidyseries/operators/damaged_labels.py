"""Finds the sound spelling of labels that lost letters to wrong decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands where a letter outside ASCII was lost.
LOST = "�"


def label_repairs(labels: DataFrame) -> DataFrame:
    """``(damaged, fits, repaired)`` for each damaged label of ``labels (label)``.

    A label is damaged if it holds U+FFFD; all others are sound.  A sound label
    fits if it equals the damaged one, except for some letter outside ASCII in
    place of each U+FFFD.  ``fits`` counts such labels; ``repaired`` is the only
    one, or NULL if there are none or several.

    Labels that fit are equal once all letters outside ASCII are masked, so
    only labels with the same mask are compared.
    """
    masked = labels.distinct().select("label", F.regexp_replace("label", r"[^\x00-\x7F]", LOST).alias("mask"))
    is_damaged = F.col("label").contains(LOST)
    damaged = masked.where(is_damaged).withColumnRenamed("label", "damaged")
    sound = masked.where(~is_damaged).withColumnRenamed("label", "sound")
    pattern = F.col("damaged")
    for sign in ("\\", "%", "_"):
        pattern = F.replace(pattern, F.lit(sign), F.lit("\\" + sign))
    fitting = F.like("sound", F.replace(pattern, F.lit(LOST), F.lit("_")))
    return (damaged.join(sound, "mask", "left").groupBy("damaged")
            .agg(F.count_if(fitting).alias("fits"), F.min(F.when(fitting, F.col("sound"))).alias("repaired"))
            .withColumn("repaired", F.when(F.col("fits") == 1, F.col("repaired"))))
