"""Order-independent content digest of a table.

Each row is hashed (SHA-256) from a canonical text of all its columns in
which a null, an empty string and a zero all differ and times keep their
microseconds. The row hashes are combined by exact sums of four 60-bit slices,
so the digest does not depend on row order or partitioning, and the sums
merge map-side (one small row per task reaches the final aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SLICES = 4
_HEX_PER_SLICE = 15


def _canonical(df: DataFrame) -> Column:
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def content_sums(df: DataFrame, by: Column | None = None) -> DataFrame:
    """``n_rows`` and the sums of the row hashes, for each value of ``by`` (as ``part``) or for the whole table."""
    sums = []
    for i in range(_SLICES):
        piece = F.substring("h", 1 + i * _HEX_PER_SLICE, _HEX_PER_SLICE)
        sums.append(F.sum(F.conv(piece, 16, 10).cast("decimal(38,0)")).alias(f"s{i}"))
    hashed = df.select((F.lit("") if by is None else by).alias("part"), F.sha2(_canonical(df), 256).alias("h"))
    return hashed.groupBy("part").agg(F.count(F.lit(1)).cast("long").alias("n_rows"), *sums)


def fingerprint_of(sums: DataFrame) -> DataFrame:
    """One row, ``digest`` and ``n_rows``, from the sums of a table's parts. However it was split, the digest is the same."""
    names = [f"s{i}" for i in range(_SLICES)]
    total = sums.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), *[F.sum(n).cast("decimal(38,0)").alias(n) for n in names])
    parts = [F.col("n_rows").cast("string"), *[F.coalesce(F.col(n).cast("string"), F.lit("0")) for n in names]]
    return total.select(F.sha2(F.concat_ws(":", *parts), 256).alias("digest"), "n_rows")


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``digest`` (hex text) and ``n_rows``."""
    return fingerprint_of(content_sums(df))
