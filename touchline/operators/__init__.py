"""Generic DataFrame operators that take column names and stay distributed under key skew."""
