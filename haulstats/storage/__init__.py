"""Crash-safe output folders and tables that stay consistent if a job is interrupted."""
