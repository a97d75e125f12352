"""Clean readings against the configured location catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.operators.readings import RAW_STEPS_SQL


def catalog_mismatch(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean rows whose name matches no catalog name exactly, per (ville, abbr).

    These are the rows the per-city export drops. Counting per (ville, abbr)
    first reduces the clean table to a few rows before it meets the catalog.
    ``catalog_ville`` is the catalog name of the code, null if it is not
    configured.
    """
    per_name = clean.groupBy("ville", "abbr").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    catalog = sites.select("abbr", F.col("ville").alias("catalog_ville"))
    names = catalog.select("catalog_ville").withColumnRenamed("catalog_ville", "ville")
    mismatched = per_name.join(names, "ville", "left_anti")
    return mismatched.join(catalog, "abbr", "left").select("ville", "abbr", "n_rows", "catalog_ville")


# Reference SQL (DuckDB dialect); ``clean`` is the step of the same name in RAW_STEPS_SQL.
CATALOG_MISMATCH_SQL = f"""WITH {RAW_STEPS_SQL}
SELECT c.ville, c.abbr, CAST(count(*) AS BIGINT) AS n_rows, max(s.ville) AS catalog_ville
FROM clean c LEFT JOIN aq_sites s ON s.abbr = c.abbr
WHERE c.ville IS NULL OR c.ville NOT IN (SELECT ville FROM aq_sites)
GROUP BY c.ville, c.abbr"""
