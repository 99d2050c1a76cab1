"""Job entry points that take their sources, destinations and clock as arguments, and are safe to rerun."""
