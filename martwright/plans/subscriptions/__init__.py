"""The subscription mart: sign-ups and cancellations by offer, region and segment."""
