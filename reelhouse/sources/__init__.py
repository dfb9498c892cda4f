"""Inputs and outputs: landed Parquet tables, raw JSON files, warehouse folders, JDBC."""
