"""A table whose earlier contents can be brought back.

Every change writes a new, numbered version as a table of its own, and the view that readers use switches to it in one
step. The view's properties are the log of all versions, so the log and the contents always change together.
One writer at a time may change a table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import unique_name

_ENTRY = "tidemark.versions."


class VersionGone(LookupError):
    """The version never existed, or a clean-up has removed it."""


class VersionedTable:
    """The table ``name``, which may have versions from earlier runs."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name
        self._written: set[str] = set()  # the data that this object may remove

    def log(self) -> dict[int, dict]:
        """Each version's ``operation``, ``row_count``, ``data`` (the table with its rows) and whether it is ``readable``."""
        if not self.spark.catalog.tableExists(self.name):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        entries = {int(r["key"].removeprefix(_ENTRY)): json.loads(r["value"]) for r in rows if r["key"].startswith(_ENTRY)}
        return dict(sorted(entries.items()))

    def _publish(self, log: dict[int, dict]) -> None:
        properties = ", ".join(f"'{_ENTRY}{version}' = '{json.dumps(entry)}'" for version, entry in log.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ({properties}) AS SELECT * FROM {log[max(log)]['data']}")

    def replace(self, rows: DataFrame, operation: str = "replace") -> int:
        """Make ``rows`` the table's contents; returns the new version's number. ``rows`` may come from the table itself."""
        if not operation.replace("_", "").isalnum():
            raise ValueError(f"an operation is one word, not {operation!r}")
        data = unique_name(f"{self.name}_data")
        rows.write.format("parquet").saveAsTable(data)
        self._written.add(data)
        return self._add(operation, data, self.spark.table(data).count())

    def _add(self, operation: str, data: str, row_count: int) -> int:
        log = self.log()
        version = max(log, default=0) + 1
        self._publish(log | {version: {"operation": operation, "row_count": row_count, "data": data, "readable": True}})
        return version

    def _entry(self, version: int) -> dict:
        entry = self.log().get(version)
        if entry is None or not entry["readable"]:
            raise VersionGone(f"{self.name} has no version {version} to read")
        return entry

    def read(self, version: int) -> DataFrame:
        return self.spark.table(self._entry(version)["data"])

    def restore(self, version: int) -> int:
        """Make an earlier version's rows current again, as a new version that shares its data; nothing is copied."""
        entry = self._entry(version)
        return self._add("restore", entry["data"], entry["row_count"])

    def clean_up(self, keep: int) -> list[str]:
        """Retire all but the ``keep`` latest versions, the current one always staying.

        Data that a kept version shares stays. Data that this object wrote is removed. Data of earlier runs is left in
        place: the tables returned hold it, and no version needs them any more.
        """
        if keep < 1:
            raise ValueError("the current version can't be removed")
        log = self.log()
        kept = set(list(log)[-keep:])
        needed = {log[version]["data"] for version in kept}
        retired = {entry["data"] for version, entry in log.items() if version not in kept} - needed
        if log:
            self._publish({version: entry | {"readable": entry["readable"] and version in kept} for version, entry in log.items()})
        for data in retired & self._written:
            self.spark.sql(f"DROP TABLE {data}")
        left = retired - self._written
        self._written -= retired
        return sorted(data for data in left if self.spark.catalog.tableExists(data))
