"""Text operators for preparing training data: cleaning, de-duplicating, scanning and encoding."""
