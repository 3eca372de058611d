"""Where release rows come from: landed tables or release files."""
