"""Readers for the shop's tables: explicit schemas, required-column checks, current lines."""
