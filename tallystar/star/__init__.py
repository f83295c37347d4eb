"""Build fact and bridge rows from survey responses, and read the stored star schema."""
