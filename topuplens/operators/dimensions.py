"""The province dimension and the code-to-name lookup.

The dimension is tiny (one row per province) and is joined only after
aggregation, so the broadcast carries a bounded, checked number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.sources.tables import read_province_dim

# Largest dimension that is shipped to every task; a bigger one is joined by shuffle.
BROADCAST_ROW_LIMIT = 100_000


class DuplicateCodeError(ValueError):
    """A province dimension lists one code more than once."""


def validate_dimension(dim: DataFrame, code: str = "province_code") -> DataFrame:
    """Reject a dimension whose codes repeat (a repeated code would multiply counts)."""
    repeated = dim.groupBy(code).count().filter(F.col("count") > 1).limit(5).collect()
    if repeated:
        codes = ", ".join(repr(r[code]) for r in repeated)
        raise DuplicateCodeError(f"province dimension repeats codes: {codes}")
    return dim


def province_dim_table(spark: SparkSession, root: str) -> DataFrame:
    """province_dim: the code-to-name table as given, checked for unique codes."""
    return validate_dimension(read_province_dim(spark, root))


def shareable(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark the dimension for broadcast when its row count is within ``limit``."""
    rows = dim.limit(limit + 1).count()
    return F.broadcast(dim) if rows <= limit else dim


def name_provinces(rows: DataFrame, dim: DataFrame, code: str = "province_code") -> DataFrame:
    """Add ``province``: the dimension name on an exact code match, else the code itself."""
    names = dim.select(F.col("province_code").alias("_code"), "province_name")
    joined = rows.join(shareable(names), rows[code] == F.col("_code"), "left")
    return joined.withColumn("province", F.coalesce("province_name", code)) \
        .drop("_code", "province_name")


def province_dim(spark: SparkSession, root: str) -> DataFrame:
    return province_dim_table(spark, root)


PROVINCE_DIM_SQL = "SELECT province_code, province_name FROM province_dim"
