"""End-to-end jobs: each function composes operators into one lazy plan."""
