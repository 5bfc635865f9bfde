"""Table readers with declared schemas, and the CSV scan, sink and indexed export."""
from martwright.sources.tables import SchemaMismatch, read_input, read_inputs

__all__ = [
    "SchemaMismatch",
    "read_input",
    "read_inputs",
]
