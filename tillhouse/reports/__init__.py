"""Analytical reports. Each takes raw rows from the bronze layer or an export and returns a DataFrame."""
