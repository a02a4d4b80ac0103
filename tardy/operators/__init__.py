"""DataFrame-to-DataFrame operators of the delivery analyses."""
