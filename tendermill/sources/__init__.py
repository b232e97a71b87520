"""Readers for payment processor data: reports, CSV exports and update feeds."""
