"""Audits that profile the raw export, measure the impact of staging and consolidation, and find inconsistencies."""
