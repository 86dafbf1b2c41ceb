"""Tables that are changed part by part.

The parts, such as the months of a fact, are stored apart. A change writes new
versions of the parts that it touches and publishes them together. All other
parts are neither read nor written, so a change costs as much as the parts it
touches, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.warehouse import Warehouse


class PartedTable:
    """The table ``name`` of a warehouse, divided by the values of its column ``part``."""

    def __init__(self, warehouse: Warehouse, name: str, part: str):
        self.warehouse = warehouse
        self.name = name
        self.part = part

    def _of_table(self):
        return F.startswith(F.col("table_name"), F.lit(f"{self.name}/"))

    def read(self) -> DataFrame | None:
        """All current parts; None before the first change."""
        paths = [p for p in self.warehouse.versions(self._of_table()).values() if p]
        return self.warehouse.spark.read.parquet(*paths) if paths else None

    def last_change(self) -> int:
        """The id of the latest change; -1 before the first one."""
        return self.warehouse.last_run(self._of_table())

    def replace(self, rows: DataFrame, parts: list, change_id: int) -> DataFrame:
        """Put ``rows`` in the place of all that ``parts`` held; return them as written.

        A part without new rows is empty from then on. The id is recorded even if no part changes.
        """
        path = self.warehouse.new_location(self.name)
        self._write(rows.withColumn("__part", F.col(self.part)), path)
        written = self.warehouse.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        # One value for each part, such as the months of a fact.
        filled = {r[0] for r in written.select(self.part).distinct().collect()}
        paths = {f"{self.name}/{value}": f"{path}/__part={value}" if value in filled else None for value in parts}
        self.warehouse.publish({**paths, f"{self.name}/": None}, change_id)
        return written

    def change(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], change_id: int) -> None:
        """Replace the touched parts by ``merge`` of their present rows and the new ones, given as one DataFrame.

        ``rows`` are merged among themselves already, so those of a part that held nothing stay where they
        were written first. Changes come with rising ids. One that was published before is not made again, so a caller that
        stopped without knowing whether its last change was complete just repeats it.
        """
        if self.last_change() >= change_id:
            return
        spark = self.warehouse.spark
        arrived = self.warehouse.new_location(f"{self.name}_arrived")
        rows = rows.withColumn("__part", F.col(self.part))
        self._write(rows, arrived)
        new = spark.read.schema(rows.schema).parquet(arrived)
        # One value for each part, such as the months of a fact.
        touched = [str(r[0]) for r in new.select("__part").distinct().collect()]
        if not touched:
            return
        stored = self.warehouse.versions(self._of_table())
        present = {value: path for value in touched if (path := stored.get(f"{self.name}/{value}"))}
        places = dict.fromkeys(touched, arrived)
        if present:
            both = spark.read.parquet(*present.values()).unionByName(
                new.where(F.col("__part").cast("string").isin(*present)).drop("__part"))
            path = self.warehouse.new_location(self.name)
            self._write(merge(both).withColumn("__part", F.col(self.part)), path)
            places |= dict.fromkeys(present, path)
        self.warehouse.publish({f"{self.name}/{value}": f"{place}/__part={value}" for value, place in places.items()}, change_id)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.hint("rebalance", "__part").write.partitionBy("__part").parquet(path)
