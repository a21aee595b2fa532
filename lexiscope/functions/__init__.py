"""Column expressions and constants of the cleaning and measuring rules."""
