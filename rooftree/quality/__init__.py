"""Data quality checks for dropped, missing, duplicated or altered data in responses, staging and the warehouse."""
