"""Reusable DataFrame operators: de-duplication, upserts, quality gates and table publishing."""
