"""Whole jobs: validation runs and the named jobs over a migration folder."""
