"""Reading the stored tables and landed feeds, and writing reports."""
