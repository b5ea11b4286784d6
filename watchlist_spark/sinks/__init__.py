"""Sinks for CSV files, warehouse tables, the lookup store and relational databases."""
