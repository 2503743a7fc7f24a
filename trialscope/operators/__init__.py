"""Reusable relational operators: first row per key, duplicate keys, connected components."""
