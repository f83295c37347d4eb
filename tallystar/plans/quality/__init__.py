"""Data quality jobs that detect and, where possible, repair issues in incoming data and the stored star schema."""
