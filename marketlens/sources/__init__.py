"""Raw export schemas, loading of the exports and versioned storage of the layers."""
from marketlens.sources.raw import RAW_TABLES, RawTables, load_raw_exports, raw_from_folder
from marketlens.sources.schemas import RAW_SCHEMAS

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "load_raw_exports", "raw_from_folder"]
