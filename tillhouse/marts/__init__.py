"""Data marts for analysts. Revenue marts count each transaction once, even if the order fact contains duplicates."""
