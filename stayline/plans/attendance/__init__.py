"""Features and attendance metrics derived from raw check-ins and memberships."""
