"""Platform state: accounts, sessions, progress and saved model SQL, and the change logs applied to them."""
