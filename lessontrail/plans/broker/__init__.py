"""Message topic audits: consumer lag, message loss and late-arriving events."""
