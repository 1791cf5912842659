"""Input schemas and readers."""

from fundlens.sources.jdbc import scan_jdbc
from fundlens.sources.schemas import SCHEMAS
from fundlens.sources.tables import (SchemaMismatch, conform, input_scan, read_inputs,
                                     read_table, table_path)

__all__ = ["SCHEMAS", "SchemaMismatch", "conform", "input_scan", "read_inputs",
           "read_table", "scan_jdbc", "table_path"]
