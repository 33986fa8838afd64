"""Reports, rankings and models over the flat file of retail order lines."""
