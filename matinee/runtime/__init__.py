"""Shared runtime utilities: skew-resistant joins and rankings, scratch tables and file system access."""
