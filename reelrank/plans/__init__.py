"""Entry-point jobs and one named query per result table."""
