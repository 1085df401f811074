"""Incremental jobs over growing inputs."""
