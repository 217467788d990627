"""Column expressions: labels, money text, branch coordinates, geometry and time."""
