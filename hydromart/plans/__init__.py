"""The composed refresh: staging, checks, publish by partition swap and markers."""
