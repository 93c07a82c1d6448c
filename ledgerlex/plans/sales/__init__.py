"""Jobs and queries over orders and the product catalog."""
