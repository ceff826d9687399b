"""Readers for input tables and raw files, plus plain-text exports."""
