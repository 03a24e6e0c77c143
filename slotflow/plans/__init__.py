"""The club's star schema as lazy query plans: staging, dimensions, facts, and their dependency graph."""
