"""Table readers, CSV ingest and stage storage."""

from cabcast.sources.stages import StageStore, path_exists, write_stage
from cabcast.sources.tables import (
    FORECASTS_SCHEMA, RIDES_SCHEMA, SCHEMAS, TRIPS_SCHEMA, WEATHER_SCHEMA, ZONES_SCHEMA,
    MissingColumnsError, read_table, require_columns, scan_csv, scan_parquet, table_path,
)

__all__ = [
    "StageStore", "path_exists", "write_stage", "FORECASTS_SCHEMA", "RIDES_SCHEMA",
    "SCHEMAS", "TRIPS_SCHEMA", "WEATHER_SCHEMA", "ZONES_SCHEMA", "MissingColumnsError",
    "read_table", "require_columns", "scan_csv", "scan_parquet", "table_path",
]
