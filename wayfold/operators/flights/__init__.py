"""Operators on flight records: cleaning, labels and statistics."""
