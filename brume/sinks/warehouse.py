"""The warehouse store: three dimension tables, and facts split by month.

See :mod:`brume.sinks.folders` for how changes are made and read. A load reads
only the months that it brings. Tables that lie elsewhere, such as an export, can
be attached: they are read along but never written, even when their rows are
revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.operators.facts import full_view
from brume.operators.reports import Star
from brume.schemas import WAREHOUSE_TABLES
from brume.sinks.folders import FolderStore

VIEW = "vue_qualite_air_complete"
FACTS = "fait_qualite_air"
MONTH = "yyyy-MM"


class Warehouse(FolderStore):
    """A warehouse as last published, and the changes made through this object."""

    schemas = WAREHOUSE_TABLES

    def keyed(self, name: str, rows: DataFrame) -> DataFrame | None:
        """Facts with their month. Their dates must have been added before."""
        if name != FACTS:
            return None
        months = self.table("dim_date").select("date_id", F.date_format("date_utc", MONTH).alias("key"))
        return rows.join(months, "date_id", "left").select("ville_id", "date_id", "heure_id", *[c for c in rows.columns if c not in ("ville_id", "date_id", "heure_id")], "key")

    def own_facts(self) -> DataFrame:
        """The facts that aren't attached."""
        return self._read([p for p in self.parts if p.table == FACTS and not p.attached], FACTS)

    def create_missing(self) -> list[str]:
        """Create the absent tables empty; returns their names."""
        created = [name for name in self.schemas if not self.exists(name)]
        for name in created:
            self.create_empty(name)
        if created:
            self.publish()
        return created

    def ensure_schema(self) -> list[str]:
        """Create the absent tables empty, then (re)register the tables and the wide view; returns the names of those created."""
        created = self.create_missing()
        self.register_views()
        return created

    def register_views(self) -> None:
        for name in self.schemas:
            self.table(name).createOrReplaceTempView(name)
        star = self.star()
        full_view(star.facts, star.dim_ville, star.dim_date, star.dim_heure).createOrReplaceTempView(VIEW)

    def star(self) -> Star:
        return Star.of(*[self.table(n) for n in ("fait_qualite_air", "dim_ville", "dim_date", "dim_heure")])
