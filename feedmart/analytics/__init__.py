"""Read-only analytics on channels, products, message text and data quality."""
