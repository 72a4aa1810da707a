"""Business tables and reports derived from the successive full backups in the silver layer."""
