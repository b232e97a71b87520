"""Card payment analytics on Spark: builds tested data marts and analyses from raw payment processor reports."""

__version__ = "0.1.0"
