"""Column expressions, plus the per-page HTML parser that runs in Python."""
