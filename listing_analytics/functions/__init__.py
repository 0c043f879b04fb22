"""Column expressions: number parsing, exact rounding and text building."""
