"""DataFrame-to-DataFrame operators; each takes DataFrames and column names, never table locations."""
