"""Named SQL views over the current state of a folder's curated tables.

Each named view is a plain ``SELECT *`` over one global temp view per folder, and Spark re-resolves
it for every statement. The global view is a lazy plan over the folder's current files, refreshed by
every build in the same application. Builds from other applications become visible after
``RiskView.refresh``, which the parameterized queries call automatically.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormstock.sources.filesystem import Folder
from stormstock.sources.store import Store

FACILITIES_BY_EXPOSURE = """
    SELECT * FROM IDENTIFIER(:view)
    WHERE supply_status = :supply_status AND highest_severity_rank >= :lowest_rank
"""
FACILITY_BY_ID = "SELECT * FROM IDENTIFIER(:view) WHERE facility_id = :facility_id"

Scorer = Callable[[Store], DataFrame]


@dataclass(frozen=True)
class RiskView:
    """Parameterized queries on a published view. Values are bound, never interpolated into SQL."""

    spark: SparkSession
    name: str
    folder: str
    score: Scorer

    def refresh(self) -> None:
        """Reopen the store and point the view at its current data."""
        tables = Store(self.spark, self.folder)
        self.score(tables).createOrReplaceGlobalTempView(_base_name(tables))

    def exposed(self, supply_status: str, lowest_rank: int) -> DataFrame:
        """Return facilities with ``supply_status`` and a severity rank >= ``lowest_rank``."""
        params = {"supply_status": supply_status, "lowest_rank": lowest_rank}
        return self._ask(FACILITIES_BY_EXPOSURE, params)

    def facility(self, facility_id: str) -> DataFrame:
        """Return the rows matching ``facility_id``, if any."""
        return self._ask(FACILITY_BY_ID, {"facility_id": facility_id})

    def _ask(self, statement: str, params: dict[str, object]) -> DataFrame:
        self.refresh()
        return self.spark.sql(statement, params | {"view": self.name})


def publish(tables: Store, name: str, score: Scorer) -> RiskView:
    """Register a store's scored facilities as a SQL view that is refreshed on every build."""
    view = RiskView(tables.spark, name, tables.path, score)
    view.refresh()
    escaped = name.replace("`", "``")
    tables.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{escaped}` AS SELECT * FROM {_qualified_name(tables)}"
    )
    return view


def renew(tables: Store, score: Scorer) -> None:
    """Refresh the store's views after a build. Does nothing if none has been published."""
    if tables.spark.catalog.tableExists(_qualified_name(tables)):
        score(tables).createOrReplaceGlobalTempView(_base_name(tables))


def _base_name(tables: Store) -> str:
    folder_uri = Folder(tables.spark, tables.path).uri
    return f"stormstock_risk_{hashlib.sha256(folder_uri.encode()).hexdigest()[:24]}"


def _qualified_name(tables: Store) -> str:
    return (
        f"{tables.spark.conf.get('spark.sql.globalTempDatabase')}.{_base_name(tables)}"
    )
