"""Raw-table schemas and readers, code-list lookups, warehouse storage and the step logger."""
