"""Billing rules that transform price sheets and the raw log into charges and reports."""
