"""DataFrame-to-DataFrame transformations. They take dates as arguments and do not publish any output."""
