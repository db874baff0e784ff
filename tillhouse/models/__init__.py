"""Staging and the three master tables: users, products and orders."""
