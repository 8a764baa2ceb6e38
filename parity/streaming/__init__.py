"""Reconciliation over a target table that is still arriving, with Structured Streaming."""
