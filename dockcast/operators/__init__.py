"""DataFrame operators that transform forecast revisions into features and documents."""
