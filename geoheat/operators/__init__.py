"""Reusable DataFrame operators: validation, range joins, the cube, ranking, versions."""
