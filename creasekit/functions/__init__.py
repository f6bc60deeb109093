"""Column expressions shared by the jobs: JSON document fields and body framing."""
