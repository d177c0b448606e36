"""Column expressions: payload access, casts, names and timestamps."""
