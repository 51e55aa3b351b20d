"""Queries over the tables `trips`, `trip_lines` and `path_requests`."""
