"""Event and session analytics. Each function takes DataFrames and returns a DataFrame."""
