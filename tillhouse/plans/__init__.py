"""Batch jobs that write and maintain the bronze, silver and gold tables."""
