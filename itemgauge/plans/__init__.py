"""Job entry points that compose operators and take input and output paths."""
