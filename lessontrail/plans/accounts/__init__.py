"""Detection of households, account farms and bot-like accounts."""
