"""Algorithms on undirected graphs stored as edge lists of `source`, `target` and `weight`."""
