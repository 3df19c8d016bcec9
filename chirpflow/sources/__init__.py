"""Reading and writing: named tables, the message topic, versioned and append-only stores."""
