"""Generic DataFrame operators: first-loaded selection, surrogate keys, checks."""
