"""General-purpose DataFrame operators that stay exact and load-balanced under heavy key skew."""
