"""Column expressions: parsing rules, the grid and the Getis-Ord statistics."""
