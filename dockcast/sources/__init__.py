"""Reading inputs, decoding loosely typed feeds, and storing tables."""
