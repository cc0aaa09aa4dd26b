"""Source tables: declared schemas, reading, and storing derived tables."""

from wagebasket.sources.schemas import SOURCE_SCHEMAS
from wagebasket.sources.tables import Sources, read_source, replace_table, replace_view, table_root

__all__ = ["SOURCE_SCHEMAS", "Sources", "read_source", "replace_table", "replace_view", "table_root"]
