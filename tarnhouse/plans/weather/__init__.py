"""Airport weather: the typed bronze and cleaned silver tables, audits and streams."""
