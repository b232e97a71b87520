"""Data quality checks for the reports and models: declarative data tests, business rules and profiling."""
