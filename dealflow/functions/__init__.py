"""Column expressions: safe parsing of exported text, exact rounding, labels and shared deal measures."""
