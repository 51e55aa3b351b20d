"""Queries over the `flight_lines` table, using 2007 as the training set and 2008 as the test set."""
