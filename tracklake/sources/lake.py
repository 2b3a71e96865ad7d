"""Storage layout of the data lake: `<root>/<layer>/<name>/`."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tracklake.sources import files
from tracklake.sources.exports import ExportFolder, FixedPathFolder
from tracklake.sources.tables import KeyedTable, Table, VersionedFolder

# Ordering columns that determine a track's latest row: fetch order, then landing file and line.
UPDATE_ORDER = ("fetched_at", "update_id")
LANDING_ORDER = ("file_name", "line_no")

# Tables that support upserts: (key columns, ordering columns, whether ordering columns are hidden).
_KEYED_TABLES = {
    ("bronze", "tracks"): (["track_id"], UPDATE_ORDER + LANDING_ORDER, False),
    ("silver", "tracks"): (["id"], UPDATE_ORDER, True),
    ("gold", "artist_popularity"): (["artists"], ["ledger_version"], True),
    ("gold", "hourly_ingest_counts"): (
        ["hour_start"],
        ["record_count", "track_count"],
        False,
    ),
    ("quarantine", "landing_lines"): (LANDING_ORDER, [], False),
    ("quarantine", "track_updates"): (["update_id"], [], False),
}

# Lookup columns of the other tables that serve point lookups.
_LOOKUP_COLUMNS = {
    ("state", "artist_popularity"): "artists",
    ("state", "request_vectors"): "id",
}


@dataclass(frozen=True)
class Lake:
    """The tables, exports and models under one root folder, on any storage Spark can write to.

    If `export_root` is set, each export uses the fixed path `<export_root>/<name>` instead.
    """

    spark: SparkSession
    root: str
    export_root: str | None = None

    def table(self, layer: str, name: str) -> Table:
        """Return a table in the given layer, as a `KeyedTable` if it supports upserts."""
        path = f"{self.root}/{layer}/{name}"
        if (layer, name) in _KEYED_TABLES:
            return KeyedTable(self.spark, path, *_KEYED_TABLES[layer, name])
        return Table(self.spark, path, _LOOKUP_COLUMNS.get((layer, name)))

    @property
    def bronze(self) -> KeyedTable:
        """Raw tracks, one row per `track_id`."""
        return self.table("bronze", "tracks")

    @property
    def silver(self) -> KeyedTable:
        """Cleaned tracks, one row per `id`."""
        return self.table("silver", "tracks")

    def gold(self, name: str) -> Table:
        """Return an analytics table in the gold layer."""
        return self.table("gold", name)

    def quarantine(self, name: str) -> Table:
        """Return the table of rejected rows for an input."""
        return self.table("quarantine", name)

    def export(self, name: str) -> ExportFolder:
        """Return an export folder for external tools."""
        if self.export_root:
            return FixedPathFolder(self.spark, f"{self.export_root}/{name}")
        return VersionedFolder(self.spark, f"{self.root}/export/{name}")

    def model(self, name: str) -> VersionedFolder:
        """Return the versioned folder of a saved model."""
        return VersionedFolder(self.spark, f"{self.root}/model/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its output tables."""
        return f"{self.root}/checkpoint/{stream_name}"

    def stored_names(self, layer: str) -> list[str]:
        """List the names in a layer that have a committed version."""
        return [
            name for name, folder in self._folders(layer).items() if folder.exists()
        ]

    def superseded(self) -> list[str]:
        """List the superseded folders in all layers, which new readers will not open."""
        return [
            path
            for layer in files.list_names(self.spark, self.root)
            for folder in self._folders(layer).values()
            for path in folder.superseded()
        ]

    def _folders(self, layer: str) -> dict[str, VersionedFolder]:
        names = files.list_names(self.spark, f"{self.root}/{layer}")
        return {
            name: VersionedFolder(self.spark, f"{self.root}/{layer}/{name}")
            for name in names
        }
