"""Column expressions for timestamps, rates, JSON payloads and identifiers."""
