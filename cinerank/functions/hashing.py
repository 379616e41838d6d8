"""Deterministic hash buckets for splits and folds.

A row's bucket depends only on its key and a seed, never on partitioning or
task order, so a split is identical on any cluster size and any rerun, and a
smaller training fraction nests inside a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(parts: list[Column], modulus: int) -> Column:
    """First 8 hex digits of MD5 of the ':'-joined parts, as an unsigned int, mod ``modulus``."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(modulus)).cast("bigint")
