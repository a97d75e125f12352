"""Column expressions shared by the operators: time parts, calendar names, rounding."""
