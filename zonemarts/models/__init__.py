"""Machine learning models. Each is trained only on its input events, never on later data."""
