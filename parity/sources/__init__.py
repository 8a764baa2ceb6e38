"""Reading the tables to compare and writing results to storage."""
