"""Column expression helpers. ``str`` arguments are column names."""
