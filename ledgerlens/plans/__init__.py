"""Whole-report plans: year reports, the multi-year document and table exports."""
