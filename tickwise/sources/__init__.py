"""Readers for landed logs and the reference tables."""
