"""Reading tables in: files, databases, message topics, API payloads, cursors."""
