"""Feed sources: zipped CSV deliveries, paginated JSON pages, and landed files."""
