"""DataFrame-to-DataFrame operators of the consumer load."""
