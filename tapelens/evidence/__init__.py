"""Per-symbol evidence from price history, sector peers, SEC filings and options data."""
