"""Single-purpose DataFrame operators over the order exports."""
