"""Operators that turn raw text into training data: cleaning, deduplication, scoring and packing."""
