"""Reusable DataFrame operators: ranking, windows, keyed scans, changelogs, upserts."""
