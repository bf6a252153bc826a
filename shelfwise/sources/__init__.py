"""Reading the inventory tables and request logs, and writing results."""
