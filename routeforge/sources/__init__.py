"""Feed sources: the raw record tables, their typed staging, and the feed's file drops."""
