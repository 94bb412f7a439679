"""Utilities that stay exact and parallel when the data is skewed towards one account or IP address."""
