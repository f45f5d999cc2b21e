"""Column expressions: strict integer parsing, flags, text, base64 and Unicode keys."""
