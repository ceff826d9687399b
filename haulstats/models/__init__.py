"""Models fitted for every group at once. A fitted model is a table with one row per group."""
