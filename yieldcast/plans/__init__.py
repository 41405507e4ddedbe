"""Jobs composed from the operators, and ready-made queries over input tables."""
