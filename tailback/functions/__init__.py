"""Column expressions for exact arithmetic, UTC time, validation, strict JSON and warning rules."""
