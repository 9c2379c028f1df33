"""Report plans over enriched lines and the star schema: each a DataFrame-to-DataFrame function."""
