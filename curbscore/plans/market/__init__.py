"""The demand model over every known city, and the planning views built on it."""
