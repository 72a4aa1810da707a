"""Data quality reports on tenant data: archives, bronze files, CSV contents and silver tables."""
