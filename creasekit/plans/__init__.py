"""Layer builds: clean tables, dimensions, facts, analytics and whole-schema builds."""
