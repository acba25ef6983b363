"""Column expressions that parse report text. Invalid values become null instead of raising."""
