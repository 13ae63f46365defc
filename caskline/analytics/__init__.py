"""Sales analytics, implemented as DataFrame transformations."""
