"""Relational building blocks over any DataFrame: conform, rank, look up, merge."""
