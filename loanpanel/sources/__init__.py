"""Reading, writing and replacing the loan tables and their delivered files."""
