"""The data mart's jobs: staging, dimensions, facts, views, reports and checks."""
