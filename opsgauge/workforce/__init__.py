"""The employee table: change requests, directory lookups and staff reports."""
