"""Cleaning, revenue reports and quality checks for orders and the product catalog."""
