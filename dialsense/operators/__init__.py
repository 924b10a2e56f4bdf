"""DataFrame-to-DataFrame operators of the dialer analytics."""
