"""Reading the input tables and publishing results."""
