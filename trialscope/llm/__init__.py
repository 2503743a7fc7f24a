"""Operators that turn raw web pages and documents into clean, packed training data."""
