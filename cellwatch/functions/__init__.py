"""Column-level building blocks: parsing, typing, rules and formatting."""
