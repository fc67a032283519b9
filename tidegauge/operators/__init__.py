"""DataFrame operators that query, clean, encode and summarise time series."""
