"""Flight jobs: the CSV-to-gold pipeline, reports, storage layouts, table changes and messaging."""
