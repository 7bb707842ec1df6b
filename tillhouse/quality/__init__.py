"""Data quality audits for each layer: rejected rows, defects that pass cleaning, and missing data."""
