"""Joins of customers, orders and order lines."""
