"""Billing and data quality audits that identify errors and their revenue impact."""
