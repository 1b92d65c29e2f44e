"""Reusable physical-plan patterns: skew-split joins, lineage cuts."""
