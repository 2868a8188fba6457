"""Data quality checks and cleansing for missing data, invalid values, misspelt names and feed failures."""
