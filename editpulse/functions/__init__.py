"""Column expressions for event time, strict JSON parsing, title matching and spike detection."""
