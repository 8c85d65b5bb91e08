"""DataFrame -> DataFrame operators: selection, validation, flattening,
dimensions, constraint checks, merges, ledgers and run reports."""
