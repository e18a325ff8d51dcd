"""Generic DataFrame operators. They know nothing about transit: keys,
columns and thresholds are arguments."""
