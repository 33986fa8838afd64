"""Demand, fares and geography of taxi trips."""
