"""Jobs and queries: each reads named tables from a folder and composes operators."""
