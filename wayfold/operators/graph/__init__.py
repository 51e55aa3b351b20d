"""Graph operators, built from DataFrame joins and aggregations."""
