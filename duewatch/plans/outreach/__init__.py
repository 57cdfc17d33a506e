"""Outreach to at-risk customers: targeting, scheduling and outcome analysis."""
