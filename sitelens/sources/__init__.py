"""Sources (raw tables) and sinks (stored reporting tables)."""

from sitelens.sources.named_tables import NamedTables
from sitelens.sources.tables import SchemaMismatch, Tables, read_declared

__all__ = ["NamedTables", "SchemaMismatch", "Tables", "read_declared"]
