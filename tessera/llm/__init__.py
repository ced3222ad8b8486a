"""Operators for preparing language-model training text: scoring, scanning, de-duplicating, packing."""
