"""Reports and analyses. Each takes DataFrames and returns one without modifying any table."""
