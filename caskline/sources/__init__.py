"""Storage layer: the CSV file stage, Parquet tables, and the warehouse that groups them."""
