"""Read tables and text exports, and write reports, quarantined records and versioned tables."""
