"""DataFrame -> DataFrame operators over raw answers, staging and history."""
