"""End-to-end jobs: each reads input tables from a folder and returns (and where needed writes) a result."""
