"""Generic DataFrame operators, parameterized by columns and limits, with no listing logic."""
