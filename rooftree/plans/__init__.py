"""Stages of the daily listings pipeline: request, response, daily file, staging, star schema, search document."""
